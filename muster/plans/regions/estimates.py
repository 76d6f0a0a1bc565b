"""Approximate distinct member counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    date_format,
    explode,
    expr,
    lit,
    percentile_approx,
)

from muster.functions.dates import date_parts
from muster.functions.kinds import in_regional_database
from muster.operators.grouping import summarize
from muster.sources.tables import ROSTER, WORKOUTS

ALL_SCOPE = "ALL"

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (25, 50, 90, 99)


def _expand_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice, with ``scope`` set to its region and to ``ALL_SCOPE``."""
    return df.withColumn("scope", explode(array("region", lit(ALL_SCOPE))))


def sketch_members(roster: DataFrame, date_part: str) -> DataFrame:
    """Compute ``roster_rows`` and an HLL ``sketch`` of member ids per region and ``date_part``."""
    return summarize(
        roster.filter("member_id IS NOT NULL AND bd_date IS NOT NULL"),
        ["region", *date_parts(date_part)],
        roster_rows="count(*)",
        # Hash ids first, because the sketch ignores empty strings.
        sketch=f"hll_sketch_agg(xxhash64(member_id), {_REGISTER_BITS})",
    )


def merge_monthly_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time unique posters, per region and across all regions."""
    month, year = (
        date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    periods = explode(array(month, year, lit(ALL_SCOPE)))
    return summarize(
        _expand_scopes(monthly_sketches).withColumn("period", periods),
        ["scope", "period"],
        roster_rows="sum(roster_rows)",
        unique_posters="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_rolling_active(
    spark: SparkSession, data_dir: str, weeks: int = 8
) -> DataFrame:
    """Estimate active members over a trailing window of ``weeks``, for each week that has posts.

    The roster is read once; only the weekly sketches are replicated across windows.
    """
    weekly_sketches = sketch_members(ROSTER.read(spark, data_dir), "week_monday")
    rolling_counts = summarize(
        weekly_sketches.selectExpr("*", f"explode(sequence(0, {weeks - 1})) AS age"),
        ["region", expr("date_add(week_monday, 7 * age) AS week_monday")],
        has_posts="min(age) = 0",
        weeks_with_posts="int(count(*))",
        active_members="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return rolling_counts.filter("has_posts").drop("has_posts")


def approx_turnout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate head count percentiles and the maximum by year, per region and overall."""
    workouts = (
        WORKOUTS.read(spark, data_dir)
        .filter(in_regional_database())
        .filter("bd_date IS NOT NULL AND pax_count IS NOT NULL")
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    yearly_stats = summarize(
        _expand_scopes(workouts),
        ["scope", *date_parts("year_num")],
        workouts="count(*)",
        max_pax="max(pax_count)",
        quantiles=percentile_approx("pax_count", probabilities, _QUANTILE_ACCURACY),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS p{percent}"
        for index, percent in enumerate(_PERCENTILES)
    )
    return yearly_stats.selectExpr("*", *quantile_exprs).drop("quantiles")
