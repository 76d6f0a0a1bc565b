"""Forecast head counts per site and day.

The forecast is a recency-weighted geometric mean of past counts, which is robust to outliers. It is
computed globally, per region, per site, and per site and weekday. Each level is smoothed towards
its parent, so a new site starts at its region's estimate.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    exp,
    expr,
    isnotnull,
    lit,
    nvl,
    try_divide,
)

from muster.functions.dates import date_parts, in_period
from muster.functions.kinds import in_regional_database
from muster.models.storage import publish_metrics
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.settings import HELD_OUT_WEEKS, Period
from muster.sources.scratch import create_scratch_folder
from muster.sources.store import publish
from muster.sources.tables import WORKOUTS

_MODEL_NAME = "turnout"
_LEVELS = ("region", "site", "iso_day")
_HALF_LIFE_DAYS = 90
# Weight of the parent level's estimate, as a pseudo-count of recent workouts.
_PRIOR_WORKOUTS = 1


def fit_turnout(history: DataFrame, cutoff: date) -> DataFrame:
    """Fit the model: ``weight`` and weighted ``total`` of log counts at each rollup ``depth``."""
    weighted = history.filter("pax_count > 0").select(
        "*",
        *date_parts("iso_day"),
        F.pow(0.5, datediff(lit(cutoff), "bd_date") / _HALF_LIFE_DAYS).alias("weight"),
    )
    return weighted.rollup(*_LEVELS).agg(
        expr(f"{len(_LEVELS)} - bit_count(grouping_id()) AS depth"),
        expr("sum(weight) AS weight"),
        expr("sum(weight * ln(pax_count)) AS total"),
    )


def with_forecast(site_days: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast`` to rows with a region, a site and a date."""
    global_mean = (
        model.filter("depth = 0").select(try_divide("total", "weight")).scalar()
    )
    df = site_days.select(
        "*", *date_parts("iso_day"), nvl(global_mean, lit(0.0)).alias("level")
    )
    smoothed_mean_sql = (
        f"(total + {_PRIOR_WORKOUTS} * level) / (weight + {_PRIOR_WORKOUTS})"
    )
    estimate = expr(f"nvl({smoothed_mean_sql}, level)")
    for depth in range(1, len(_LEVELS) + 1):
        join_key = _LEVELS[:depth]
        sums = model.filter(col("depth") == depth).select(*join_key, "weight", "total")
        df = (
            skew_join(df, sums, join_key)
            .withColumn("level", estimate)
            .drop("weight", "total")
        )
    return df.select(*site_days.columns, F.round(exp("level"), 6).alias("forecast"))


def turnout_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HELD_OUT_WEEKS,
) -> DataFrame:
    """Forecast head counts per site and day in ``period`` from earlier data, alongside actuals."""
    output_dir = output_dir or create_scratch_folder(spark)
    cutoff = period.first - timedelta(days=1)
    workouts = WORKOUTS.read(spark, data_dir).filter(
        in_regional_database() & isnotnull("site")
    )
    history = workouts.filter(col("bd_date") <= cutoff)
    model = publish(fit_turnout(history, cutoff), output_dir, f"models/{_MODEL_NAME}")
    site_days = summarize(
        workouts.filter(in_period(period)),
        ["region", "site", "bd_date"],
        actual="avg(pax_count)",
    )
    forecasts = publish(with_forecast(site_days, model), output_dir, "turnout_forecast")
    metrics = summarize(
        forecasts.withColumn("baseline", history.select(avg("pax_count")).scalar()),
        [],
        site_days="count(actual)",
        mean_error="avg(abs(actual - forecast))",
        baseline_error="avg(abs(actual - baseline))",
    )
    publish_metrics(metrics, output_dir, _MODEL_NAME)
    return forecasts
