"""Profile the tables, sites and date ranges in the regional databases."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, explode, lit

from muster.functions.dates import date_parts, in_period
from muster.functions.kinds import in_regional_database
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.settings import STUDY_DATES, Period
from muster.sources.tables import DATABASES, REGIONAL_TABLES, WORKOUTS

_EXTENT_AGGS = {
    "first_date": "min(bd_date)",
    "last_date": "max(bd_date)",
    "workouts": "count(bd_date)",
}


def combine_regions(
    workouts: DataFrame, databases: DataFrame, period: Period
) -> DataFrame:
    """Return the workouts in ``period`` from all listed regional databases, with date parts."""
    regions = databases.filter(in_regional_database())
    return skew_join(
        workouts.filter(in_period(period)), regions, ["region"], "semi"
    ).select(
        "region",
        "site",
        "bd_date",
        "pax_count",
        "fng_count",
        *date_parts("month_name", "day_of_week", "iso_year", "iso_week", "iso_day"),
    )


def region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest date of each workout table in each regional database."""
    table_key = ["region", "table_name"]
    table_dfs = [
        source.read(spark, data_dir).withColumn("table_name", lit(source.name))
        for source in REGIONAL_TABLES
    ]
    unioned = reduce(
        DataFrame.union, (df.select(*table_key, "bd_date") for df in table_dfs)
    )
    stats = summarize(
        unioned, table_key, row_count="count(*)", last_date="max(bd_date)"
    )
    names = explode(lit([source.name for source in REGIONAL_TABLES]))
    regions = DATABASES.read(spark, data_dir).filter(in_regional_database())
    return skew_join(regions.withColumn("table_name", names), stats, table_key).fillna(
        {"row_count": 0}
    )


def region_extents(
    spark: SparkSession, data_dir: str, period: Period = STUDY_DATES
) -> DataFrame:
    """Return the date range and workout count per region, to help detect mistyped dates."""
    return summarize(
        WORKOUTS.read(spark, data_dir).filter(in_regional_database()),
        ["region"],
        **_EXTENT_AGGS,
        undated="count_if(bd_date IS NULL)",
        out_of_range=count_if(~in_period(period)),
    )


def site_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and workout count per site, without normalizing site names."""
    workouts = WORKOUTS.read(spark, data_dir).filter(in_regional_database())
    return summarize(
        workouts.filter("site IS NOT NULL"), ["region", "site"], **_EXTENT_AGGS
    )
