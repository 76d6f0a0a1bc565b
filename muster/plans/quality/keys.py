"""Checks for join key uniqueness and the referential integrity of site names and ids."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_extract, regexp_replace, when

from muster.functions.kinds import KIND_RULES
from muster.functions.reports import field
from muster.functions.text import normalize_text
from muster.keys import POST_KEY
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.plans.fact.directories import flatten_accounts, deduplicate_channels_by_name
from muster.sources import tables


def check_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics. Rows with a null key column are counted separately."""
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    key_counts = summarize(df, key_cols, copies="count(*)").selectExpr(
        "copies", f"{not_null} AS complete"
    )
    return summarize(
        key_counts,
        [],
        total_rows="nvl(sum(copies), 0)",
        null_key_rows="nvl(sum(copies) FILTER (WHERE NOT complete), 0)",
        distinct_keys="count_if(complete)",
        repeated_keys="count_if(complete AND copies > 1)",
        max_rows="nvl(max(copies) FILTER (WHERE complete), 0)",
    ).selectExpr("*", "repeated_keys = 0 AS passed")


def _index_by_id_and_name(channels: DataFrame) -> DataFrame:
    """Build a channel lookup keyed on ``site_ref``: the id if ``by_id`` is true, else the name."""
    channel_cols = ("region", "site_id", "site")
    return channels.selectExpr(
        *channel_cols, "true AS by_id", "site_id AS site_ref"
    ).union(
        deduplicate_channels_by_name(channels).selectExpr(
            *channel_cols, "false AS by_id", "site AS site_ref"
        )
    )


def join_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lookup keys for duplicates that would cause join fan-out."""
    members = flatten_accounts(tables.ACCOUNTS.read(spark, data_dir))
    checks = {
        "channel_name": (tables.CHANNELS.read(spark, data_dir), ["region", "site"]),
        "member_name": (members, ["region", "member"]),
        "site_leader": (tables.SITE_LEADERS.read(spark, data_dir), ["region", "site"]),
        "award_code": (tables.CATALOGUE.read(spark, data_dir), ["code"]),
        "ledger_member": (tables.read_wide_ledger(spark, data_dir), ["pax_id"]),
        "roster_post": (tables.ROSTER.read(spark, data_dir), POST_KEY),
    }
    results = [
        check_key_uniqueness(df, key_cols).selectExpr(f"'{name}' AS check_name", "*")
        for name, (df, key_cols) in checks.items()
    ]
    return reduce(DataFrame.union, results)


def unmatched_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site names and ids with no matching public channel. Site metrics exclude their posts.

    If a name matches a channel apart from case or surrounding spaces, that is its ``suggestion``.
    """
    ref_cols = [
        (tables.REPORTS, "site"),
        (tables.SITE_LEADERS, "site"),
        (tables.ROSTER, "site_id"),
    ]
    ref_dfs = [
        source.read(spark, data_dir).selectExpr(
            f"'{source.name}' AS source",
            "region",
            f"{column == 'site_id'} AS by_id",
            f"{column} AS site_ref",
        )
        for source, column in ref_cols
    ]
    join_key = ["region", "by_id", "site_ref"]
    site_refs = reduce(DataFrame.union, ref_dfs).filter("site_ref IS NOT NULL")
    channels = _index_by_id_and_name(tables.CHANNELS.read(spark, data_dir))
    ref_counts = summarize(site_refs, ["source", *join_key], row_count="count(*)")
    unmatched = skew_join(ref_counts, channels, join_key, "anti")
    suggestions = channels.filter("NOT by_id").selectExpr(
        "region", "by_id", "site AS tidied", "site AS suggestion"
    )
    normalized = unmatched.withColumn("tidied", normalize_text("site_ref"))
    return skew_join(normalized, suggestions, ["region", "by_id", "tidied"]).select(
        "source", "region", "site_ref", "row_count", "suggestion"
    )


def actual_site_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the actual site of workouts in special channels from the report's location line.

    The line contains a channel tag such as ``<#id|name>``, a channel name, or free text.
    """
    is_special = col("site").isin([rule.site for rule in KIND_RULES.values()])
    site_line = field("report_text", "ao", "location", "where").alias("site_line")
    reports = tables.REPORTS.read(spark, data_dir)
    locations = reports.filter(is_special).select("backblast_id", "region", site_line)
    is_tag = col("site_line").startswith("<#")
    tagged_id = regexp_extract("site_line", r"\A<#([^|>]*)", 1)
    site_name = lower(regexp_replace("site_line", r"\A#", ""))
    site_refs = locations.withColumns(
        {"by_id": is_tag, "site_ref": when(is_tag, tagged_id).otherwise(site_name)}
    )
    channels = _index_by_id_and_name(tables.CHANNELS.read(spark, data_dir))
    return skew_join(site_refs, channels, ["region", "by_id", "site_ref"]).selectExpr(
        *locations.columns, "site_id AS actual_site_id", "site AS actual_site"
    )
