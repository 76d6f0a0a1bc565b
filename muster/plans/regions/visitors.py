"""Cross-region attendance. Regions do not share member ids, so members are matched by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, rtrim

from muster.functions.dates import date_parts, in_period
from muster.functions.kinds import KIND_RULES
from muster.functions.text import strip_region_suffix, normalize_text
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.settings import REGION_PREFIX, Period
from muster.sources.tables import DATABASES, NAMED_POSTS

_SPECIAL_KINDS = ("blackops", "ruck", "qsource")
_KINDS = ("standard", *_SPECIAL_KINDS)


def _name_without_region() -> Column:
    return rtrim(strip_region_suffix("pax"))


def count_home_and_away(
    fact: DataFrame, named_posts: DataFrame, iso_year: int
) -> DataFrame:
    """Count home, away and total posts of each kind in ``iso_year``, per region and member name.

    Other regions expose only a post's channel, so the channel alone determines its kind. Away posts
    are the name's total across all regions minus those in its own, avoiding a pairwise region join.
    """
    in_year = in_period(Period.iso_year(iso_year))
    member_key = ["region", "member"]
    home_counts = summarize(
        fact.filter(in_year),
        member_key,
        **{f"{kind}_home": f"count_if({kind}_flag)" for kind in _KINDS},
    )
    special_aggs = {
        kind: f"count_if(site = '{KIND_RULES[kind].site}')" for kind in _SPECIAL_KINDS
    }
    region_counts = summarize(
        named_posts.filter(in_year & (strip_region_suffix("pax") != "")),
        ["region", _name_without_region().alias("member")],
        standard=" - ".join(["count(*)", *special_aggs.values()]),
        **special_aggs,
    )
    global_counts = summarize(
        region_counts, ["member"], **{f"{kind}_all": f"sum({kind})" for kind in _KINDS}
    )
    columns = []
    for kind in _KINDS:
        away_expr = f"nvl({kind}_all, 0) - nvl({kind}, 0)"
        total_expr = f"{kind}_home + {away_expr}"
        columns += [
            f"{kind}_home",
            f"{away_expr} AS {kind}_away",
            f"{total_expr} AS {kind}_total",
        ]
    return skew_join(
        skew_join(home_counts, region_counts, member_key), global_counts, ["member"]
    ).selectExpr(*member_key, *columns)


def compute_visitor_flows(named_posts: DataFrame, databases: DataFrame) -> DataFrame:
    """Posts and visitors per year between regions, from names such as ``Gasket (Metro)``."""
    suffix_pattern = r"\A[^(]++\(([^)]*+)\)"
    from_region = concat(
        lit(REGION_PREFIX), normalize_text(regexp_extract("pax", suffix_pattern, 1))
    )
    posts = (
        named_posts.filter(
            col("pax").rlike(suffix_pattern) & col("bd_date").isNotNull()
        )
        .select(from_region, "region", _name_without_region(), "site", "bd_date")
        .toDF("from_region", "to_region", "visitor", "site", "bd_date")
        .filter("from_region != to_region")
        .distinct()
    )
    flows = summarize(
        posts,
        ["from_region", "to_region", *date_parts("iso_year")],
        posts="count(*)",
        visitors="count(DISTINCT visitor)",
    )
    return skew_join(
        flows, databases.selectExpr("region AS from_region"), ["from_region"], "semi"
    )


def visitor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly visits between regions, using the home region suffix in visitor names."""
    return compute_visitor_flows(
        NAMED_POSTS.read(spark, data_dir), DATABASES.read(spark, data_dir)
    )


def member_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts and first and last visit by site, plus total posts, per region and member name.

    Rucks and study sessions (``qsource``) are excluded.
    """
    is_excluded = col("site").isin(KIND_RULES["ruck"].site, KIND_RULES["qsource"].site)
    member_key = ["region", "pax"]
    site_stats = summarize(
        NAMED_POSTS.read(spark, data_dir)
        .filter(~is_excluded)
        .filter("pax IS NOT NULL"),
        [*member_key, "site"],
        posts="count(*)",
        first_date="min(bd_date)",
        last_date="max(bd_date)",
    )
    return skew_join(
        site_stats,
        summarize(site_stats, member_key, member_posts="sum(posts)"),
        member_key,
    )
