"""Deduplicate roster posts and find the workouts that appear only in the roster."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import concat_ws, count, trunc

from muster.keys import POST_KEY, SITE_DAY_KEY
from muster.operators.grouping import summarize
from muster.operators.joins import clustered_join, skew_join
from muster.operators.partitioning import repartition_by_size
from muster.plans.fact.directories import with_site_name
from muster.sources.tables import CHANNELS, REPORTS, ROSTER

# A post counts as a lead if any of its records lists the member as the leader.
LEAD_FLAG_AGG = "bool_or(leader_id <=> member_id)"


def distinct_posts(roster: DataFrame) -> DataFrame:
    """Deduplicate by member and site day, setting ``lead_flag`` if the member led in any record."""
    return summarize(roster.dropna(subset=POST_KEY), POST_KEY, lead_flag=LEAD_FLAG_AGG)


def list_reported_days(reports: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the site days that have a report, even an empty one.

    A report covers every channel in its region that matches its site name.
    """
    days = (
        reports.select("region", "site", "bd_date")
        .filter("bd_date IS NOT NULL")
        .distinct()
    )
    return skew_join(days, channels, ["region", "site"], "inner").select(SITE_DAY_KEY)


def drop_reported(
    roster: DataFrame, reports: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the roster rows for site days that have no report."""
    valid_roster = roster.filter("site_id IS NOT NULL AND bd_date IS NOT NULL")
    reported_days = list_reported_days(reports, channels)
    cluster_cols = ["region", "site_id", trunc("bd_date", "month")]
    return clustered_join(
        valid_roster, reported_days, SITE_DAY_KEY, cluster_cols, "anti"
    )


def fill_from_roster(
    roster: DataFrame, reports: DataFrame, channels: DataFrame
) -> DataFrame:
    """Build attendance rows for unreported workouts, treating each site day as one workout."""
    unreported = drop_reported(
        roster.filter("member_id IS NOT NULL"), reports, channels
    )
    posts = summarize(
        repartition_by_size(unreported, SITE_DAY_KEY), POST_KEY, lead_flag=LEAD_FLAG_AGG
    )
    pax_count = count("*").over(Window.partitionBy(*SITE_DAY_KEY)).cast("int")
    return with_site_name(posts.withColumn("pax_count", pax_count), channels).select(
        "region",
        concat_ws(":", "site_id", "bd_date").alias("workout_id"),
        "member_id",
        "site_id",
        "site",
        "bd_date",
        "pax_count",
        "lead_flag",
    )


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site days that are in the roster but have no report, with their head counts."""
    channels = CHANNELS.read(spark, data_dir)
    unreported = drop_reported(
        ROSTER.read(spark, data_dir), REPORTS.read(spark, data_dir), channels
    )
    days = summarize(
        unreported, SITE_DAY_KEY, pax_count="int(count(DISTINCT member_id))"
    )
    return with_site_name(days, channels).select(*SITE_DAY_KEY, "site", "pax_count")


def roster_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build attendance rows from the roster for workouts that have no report."""
    return fill_from_roster(
        ROSTER.read(spark, data_dir),
        REPORTS.read(spark, data_dir),
        CHANNELS.read(spark, data_dir),
    )
