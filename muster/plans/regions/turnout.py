"""Aggregate recorded head counts at regular sites by week and by weekday.

Ratios to the weekly mean are computed from daily aggregates rather than individual workouts, so
every window partition in this module has at most seven rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from muster.functions.dates import SUNDAY, date_parts, day_name, in_period
from muster.functions.kinds import at_regular_site, in_regional_database
from muster.operators.grouping import summarize
from muster.settings import STUDY_DATES, Period
from muster.sources.tables import REPORTS, WORKOUTS

_REGION_WEEK_KEY = ["region", "week_monday"]
_COUNT_AGGS = {
    "pax_count": "coalesce(sum(pax_count), 0)",
    "fng_count": "coalesce(sum(fng_count), 0)",
}


def read_study_workouts(
    spark: SparkSession, data_dir: str, period: Period, region: str | None = None
) -> DataFrame:
    """Read the workouts at regular sites within ``period``, optionally filtered to ``region``."""
    study_filter = in_regional_database() & at_regular_site() & in_period(period)
    return _filter_by_region(WORKOUTS.read(spark, data_dir), region).filter(
        study_filter
    )


def _read_regular_reports(
    spark: SparkSession, data_dir: str, region: str | None
) -> DataFrame:
    reports = _filter_by_region(REPORTS.read(spark, data_dir), region)
    return reports.filter(at_regular_site()).filter("bd_date IS NOT NULL")


def _filter_by_region(df: DataFrame, region: str | None) -> DataFrame:
    return df if region is None else df.filter(col("region") == region)


def _ratio_to_mean(total_col: str, count_col: str, week_key: Sequence[str]) -> Column:
    """Divide a day's ``total_col`` by the weekly mean. ``count_col`` is its observation count."""
    window = Window.partitionBy(*week_key)
    return try_divide(
        total_col,
        try_divide(F.sum(total_col).over(window), F.sum(count_col).over(window)),
    )


def _aggregate_site_days(workouts: DataFrame) -> DataFrame:
    """Aggregate head counts per site day, with the sum and count of ratios to the site-week mean."""
    site_days = summarize(
        workouts,
        ["region", "site", *date_parts("week_monday", "iso_day")],
        workouts="count(*)",
        counted="count(pax_count)",
        heads="sum(pax_count)",
    )
    ratios = _ratio_to_mean("heads", "counted", [*_REGION_WEEK_KEY, "site"])
    return site_days.withColumn("site_ratios", ratios).selectExpr(
        "*", "nvl2(site_ratios, counted, 0) AS rated"
    )


def _aggregate_by_weekday(daily: DataFrame, **aggs: str) -> DataFrame:
    group_cols = ["region", "iso_day", day_name(col("iso_day")).alias("day_of_week")]
    return summarize(daily, group_cols, **aggs)


def compare_weekdays(workouts: DataFrame) -> DataFrame:
    """Compute each weekday's relative deviation from the weekly mean turnout of region and site.

    Sundays are included in the means but excluded from the output.
    """
    daily = summarize(
        _aggregate_site_days(workouts),
        [*_REGION_WEEK_KEY, "iso_day"],
        **{
            name: f"sum({name})"
            for name in ("counted", "heads", "site_ratios", "rated")
        },
    ).withColumn("region_ratios", _ratio_to_mean("heads", "counted", _REGION_WEEK_KEY))
    return _aggregate_by_weekday(
        daily.filter(col("iso_day") != SUNDAY),
        day_rel_actual="try_divide(sum(region_ratios), sum(nvl2(region_ratios, counted, 0))) - 1",
        day_rel_adj="try_divide(sum(site_ratios), sum(rated)) - 1",
    )


def compute_daily_totals(workouts: DataFrame) -> DataFrame:
    """Compute daily totals per region and their relative deviation from the week's daily mean."""
    daily = summarize(
        workouts, ["region", "bd_date"], workouts="count(*)", **_COUNT_AGGS
    )
    return daily.select("*", *date_parts("week_monday"), lit(1).alias("days")).select(
        *daily.columns,
        (_ratio_to_mean("pax_count", "days", _REGION_WEEK_KEY) - 1).alias("pax_rel"),
        (_ratio_to_mean("fng_count", "days", _REGION_WEEK_KEY) - 1).alias("fng_rel"),
    )


def weekday_relativity(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_DATES,
    region: str | None = None,
) -> DataFrame:
    """Compare each weekday's turnout with the weekly mean, both raw and adjusted for site."""
    return compare_weekdays(read_study_workouts(spark, data_dir, period, region))


def region_daily_totals(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_DATES,
    region: str | None = None,
) -> DataFrame:
    """Count daily workouts, posts and newcomers per region, compared with the week's daily mean."""
    return compute_daily_totals(read_study_workouts(spark, data_dir, period, region))


def weekday_relativity_daily(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_DATES,
    region: str | None = None,
) -> DataFrame:
    """Compare each weekday's regional post and newcomer totals with the daily mean."""
    daily = region_daily_totals(spark, data_dir, period, region).select(
        "*", *date_parts("iso_day")
    )
    return _aggregate_by_weekday(
        daily.filter(col("iso_day") != SUNDAY),
        day_pax_rel="avg(pax_rel)",
        day_fng_rel="avg(fng_rel)",
    )


def weekly_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_DATES,
    region: str | None = None,
) -> DataFrame:
    """Count posts and newcomers at regular sites per region and week."""
    workouts = read_study_workouts(spark, data_dir, period, region)
    week_key = ["region", *date_parts("week_monday")]
    return summarize(workouts, week_key, week_start="min(bd_date)", **_COUNT_AGGS).drop(
        "week_monday"
    )


def weekday_mean_turnout(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Compute mean reported head count per weekday, absolute and relative to the site-week mean."""
    return _aggregate_by_weekday(
        _aggregate_site_days(_read_regular_reports(spark, data_dir, region)),
        reports="sum(workouts)",
        mean_pax="try_divide(sum(heads), sum(counted))",
        mean_ratio="try_divide(sum(site_ratios), sum(rated))",
    )


def site_week_totals(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Compute the report count, post count and mean head count per regular site and week."""
    return summarize(
        _read_regular_reports(spark, data_dir, region),
        ["region", "site", *date_parts("iso_year", "iso_week")],
        reports="count(*)",
        pax_count=_COUNT_AGGS["pax_count"],
        mean_pax="avg(pax_count)",
    )
