"""Separate site and weekday effects on turnout using iterative proportional fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from muster.functions.dates import date_parts, day_name
from muster.operators.grouping import summarize
from muster.operators.iteration import iterate
from muster.operators.joins import skew_join
from muster.plans.regions.turnout import read_study_workouts
from muster.settings import STUDY_DATES, Period
from muster.sources.scratch import materialize

_WEEKDAY_NUMBERS = range(1, 8)


def fit_site_weekday_factors(workouts: DataFrame, iterations: int) -> DataFrame:
    """Fit ``head count = site factor * weekday factor`` in each region.

    Weekday factors start at 1. Each iteration fits the site factors given the weekday factors,
    then the reverse. The input is pivoted to one row per site, with columns for each weekday.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    site_totals = materialize(
        summarize(
            workouts.filter("pax_count > 0").select("*", *date_parts("iso_day")),
            ["region", "site"],
            heads="sum(pax_count)",
            **{
                f"heads_{day}": f"sum(if(iso_day = {day}, pax_count, 0))"
                for day in _WEEKDAY_NUMBERS
            },
            **{f"held_{day}": f"count_if(iso_day = {day})" for day in _WEEKDAY_NUMBERS},
        )
    )
    site_factor_expr = expr(
        f"heads / ({' + '.join(f'held_{day} * day_{day}' for day in _WEEKDAY_NUMBERS)})"
    )
    # A weekday with no workouts in the region gets a factor of 0.
    weekday_factor_exprs = [
        expr(
            f"nvl(try_divide(sum(heads_{day}), sum(held_{day} * factor)), 0) AS day_{day}"
        )
        for day in _WEEKDAY_NUMBERS
    ]

    def fit_site_factors(weekday_factors: DataFrame) -> DataFrame:
        return skew_join(site_totals, weekday_factors, ["region"]).withColumn(
            "factor", site_factor_expr
        )

    def update_weekday_factors(weekday_factors: DataFrame) -> DataFrame:
        return (
            fit_site_factors(weekday_factors)
            .groupBy("region")
            .agg(*weekday_factor_exprs)
        )

    initial_factors = site_totals.selectExpr(
        "region", *(f"1D AS day_{day}" for day in _WEEKDAY_NUMBERS)
    ).distinct()
    previous_factors = materialize(
        iterate(initial_factors, update_weekday_factors, iterations - 1)
    )
    stack_args = ", ".join(f"{day}, day_{day}" for day in _WEEKDAY_NUMBERS)
    final_weekday_factors = (
        update_weekday_factors(previous_factors)
        .selectExpr(
            "region",
            "'weekday' AS kind",
            f"stack(7, {stack_args}) AS (iso_day, factor)",
        )
        .filter("factor > 0")
        .select("region", "kind", day_name(col("iso_day")).alias("label"), "factor")
    )
    final_site_factors = fit_site_factors(previous_factors).selectExpr(
        "region", "'site' AS kind", "site AS label", "factor"
    )
    return final_site_factors.unionByName(final_weekday_factors)


def site_weekday_factors(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_DATES,
    iterations: int = 20,
) -> DataFrame:
    """Jointly estimate the site and weekday effects on turnout for each region."""
    return fit_site_weekday_factors(
        read_study_workouts(spark, data_dir, period), iterations
    )
