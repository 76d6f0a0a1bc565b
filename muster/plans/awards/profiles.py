"""Weekly, monthly and yearly activity metrics per member.

Only standard workouts at a listed site count as posts and leads; study sessions and unscheduled
workouts count regardless of location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from muster.functions.dates import date_parts, in_period
from muster.operators.grouping import summarize
from muster.operators.partitioning import repartition_by_size
from muster.plans.fact.attendance import read_attendance
from muster.settings import AWARD_YEAR, Period

IS_POST = "standard_flag AND site_id IS NOT NULL"
NAMED_MEMBER_KEY = ("member_id", "region", "member")

_SITE_METRICS = ["posts", "leads", "sites", "sites_led"]
_MONTHLY_METRICS = [*_SITE_METRICS, "places_led", "qsource_posts", "blackops_posts"]
_COUNT_CONDITIONS = {
    "posts": IS_POST,
    "leads": f"{IS_POST} AND lead_flag",
    "forge": f"{IS_POST} AND forge_flag",
    "leads_anywhere": "standard_flag AND lead_flag",
    "all_posts": "standard_flag OR blackops_flag",
    "qsource_posts": "qsource_flag",
    "blackops_posts": "blackops_flag",
}
_SUMS = {name: f"sum({name})" for name in _COUNT_CONDITIONS}


def filter_by_year(attendance: DataFrame, year: int) -> DataFrame:
    """Filter to a calendar year: by date for source scans, by ``year_num`` for a stored fact."""
    return attendance.filter(in_period(Period.calendar_year(year))).filter(
        f"year_num = {year:d}"
    )


def _count_per_site(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return summarize(
        df,
        [*group_by, "site_id"],
        **{n: f"count_if({c})" for n, c in _COUNT_CONDITIONS.items()},
    )


def aggregate_activity(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count posts, leads and sites per group, pre-aggregating by site to avoid distinct counts."""
    return _roll_up_site_counts(_count_per_site(df, group_by), group_by)


def _roll_up_site_counts(site_counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return summarize(
        site_counts,
        group_by,
        **_SUMS,
        sites="count_if(posts > 0)",
        extra_sites="greatest(count_if(posts > 0) - 1, 0)",
        sites_led="count_if(leads > 0)",
        forge_sites="count_if(forge > 0)",
        # For this metric, all unlisted sites together count as one additional place.
        places_led="count_if(leads_anywhere > 0)",
        best_site_posts="max(posts)",
    )


def build_yearly_profile(
    attendance: DataFrame, year: int, group_by: Sequence[str] = NAMED_MEMBER_KEY
) -> DataFrame:
    """Return one row per member with yearly totals, weekly and monthly maxima and travel bonus.

    Rows are shuffled once, by member, and aggregated to counts per site, month and week. The same
    task rolls these up by week, month and year, so no join is needed. ``group_by`` lists the member
    columns to keep; fewer columns make the query cheaper.
    """
    df = repartition_by_size(filter_by_year(attendance, year), ["member_id"])
    df = df.select("*", *date_parts("week_monday", "month_start"))
    period_counts = _count_per_site(
        df, [*group_by, "week_monday", "month_start"]
    ).selectExpr(
        "*",
        "stack(3, 'week', week_monday, 'month', month_start, 'year', NULL) AS (span, start)",
    )
    period_key = [*group_by, "span", "start"]

    def build_max_expr(metric: str, grain: str) -> str:
        return f"max({metric}) FILTER (WHERE span = '{grain}')"

    yearly_metrics = ("posts", "leads", "forge", "sites", "sites_led", "forge_sites")
    return summarize(
        _roll_up_site_counts(
            summarize(period_counts, [*period_key, "site_id"], **_SUMS), period_key
        ),
        group_by,
        **{
            f"{name}_week_max": build_max_expr(name, "week")
            for name in [*_SITE_METRICS, "all_posts"]
        },
        travel_bonus="sum(extra_sites) FILTER (WHERE span = 'week')",
        qsource_weeks="count_if(span = 'week' AND qsource_posts > 0)",
        **{
            f"{name}_month_max": build_max_expr(name, "month")
            for name in _MONTHLY_METRICS
        },
        **{f"{name}_year": build_max_expr(name, "year") for name in yearly_metrics},
        best_site_posts=build_max_expr("best_site_posts", "year"),
        qsource_year=build_max_expr("qsource_posts", "year"),
        blackops_year=build_max_expr("blackops_posts", "year"),
    )


def member_week_profile(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return weekly posts, leads and sites per member, for weekly awards and the travel bonus."""
    week_key = ["member_id", "iso_year", "iso_week"]
    activity = aggregate_activity(
        filter_by_year(read_attendance(spark, data_dir, fact_dir), year), week_key
    )
    return activity.select(
        *week_key, *_SITE_METRICS, "extra_sites", "all_posts", "qsource_posts"
    )


def member_month_profile(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return monthly posts, leads, sites and special sessions per member, for monthly awards."""
    month_key = ["member_id", "month_num"]
    activity = aggregate_activity(
        filter_by_year(read_attendance(spark, data_dir, fact_dir), year), month_key
    )
    return activity.select(*month_key, *_MONTHLY_METRICS)


def member_year_profile(
    spark: SparkSession,
    data_dir: str,
    year: int = AWARD_YEAR,
    fact_dir: str | None = None,
) -> DataFrame:
    """Return each member's yearly totals, weekly, monthly and per-site maxima, and travel bonus."""
    return build_yearly_profile(read_attendance(spark, data_dir, fact_dir), year)
