"""Identity resolution: match accounts that belong to the same person across regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from muster.functions.text import strip_region_suffix, normalize_text
from muster.operators.graphs import connected_components
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.sources.tables import ACCOUNTS


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Link accounts that share an email, or both a real name and a nickname.

    Each account is linked to the lowest account id with the same match key, which yields the same
    connected components as linking all pairs.
    """
    match_keys = (
        accounts.select(
            "member_id",
            normalize_text("profile.email").alias("email"),
            normalize_text("profile.real_name").alias("name"),
            normalize_text(strip_region_suffix("profile.display_name")).alias(
                "nickname"
            ),
        )
        .selectExpr(
            "member_id AS a", "stack(2, array(email), array(name, nickname)) AS trait"
        )
        .filter("forall(trait, part -> part != '')")
    )
    shared_keys = summarize(
        match_keys, ["trait"], b="min(a)", bearers="count(*)"
    ).filter("bearers > 1")
    return skew_join(match_keys, shared_keys, ["trait"], "inner").select("a", "b")


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Assign each account a ``person_id``, the lowest account id in its connected component."""
    components = connected_components(link_accounts(accounts)).toDF(
        "member_id", "component"
    )
    clustered = skew_join(
        accounts.select("member_id", "region"), components, ["member_id"]
    )
    clustered = clustered.withColumn("person_id", coalesce("component", "member_id"))
    cluster_sizes = summarize(
        clustered, ["person_id"], accounts="count(*)", regions="count(DISTINCT region)"
    )
    return skew_join(clustered, cluster_sizes, ["person_id"]).select(
        "member_id", *cluster_sizes.columns
    )


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts that belong to the same person across regions."""
    return cluster_accounts(ACCOUNTS.read(spark, data_dir))
