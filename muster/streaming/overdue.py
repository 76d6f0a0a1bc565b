"""Alerts for workouts on the roster that get no written report within two days."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from muster.keys import SITE_DAY_KEY
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join, salted_join
from muster.operators.partitioning import prevent_large_broadcast
from muster.plans.fact.directories import with_site_name
from muster.sources import files
from muster.sources.store import StoredTable
from muster.sources.tables import CHANNELS, REPORTS, ROSTER
from muster.streaming.history import replay
from muster.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    checkpoint_folder,
    foreach_materialized_batch,
    start,
)

_GRACE_PERIOD = "INTERVAL 48 HOURS"
_DAY_SCHEMA = "region string, site_id string, bd_date date, site string"


def alert_table(spark: SparkSession, output_dir: str) -> StoredTable:
    location = files.join(output_dir, "overdue_alerts")
    return StoredTable(spark, location, f"{_DAY_SCHEMA}, due_on date", SITE_DAY_KEY)


def waiting_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of unreported site days whose deadline has not passed yet."""
    location = files.join(output_dir, "awaited_reports")
    return StoredTable(spark, location, f"{_DAY_SCHEMA}, deadline timestamp_ntz")


def _insert_alerts(site_days: DataFrame, output_dir: str) -> None:
    alerts = site_days.selectExpr("*", "date(deadline) AS due_on")
    alert_table(site_days.sparkSession, output_dir).insert(alerts)


def _track_site_days(
    roster: DataFrame, reports: DataFrame, channels: DataFrame, feed_lag_hours: int
) -> DataFrame:
    """Aggregate the ``deadline``, ``first_report`` and watermark (``reached``) per site day."""
    site_reports = salted_join(
        reports, channels, ["region", "site"], "inner", "backblast_id"
    )
    events = roster.select(*SITE_DAY_KEY, "recorded_at").unionByName(
        site_reports.select(*SITE_DAY_KEY, "posted_at"), allowMissingColumns=True
    )
    return summarize(
        events.dropna(subset=SITE_DAY_KEY),
        SITE_DAY_KEY,
        deadline=f"min(recorded_at) + {_GRACE_PERIOD}",
        first_report="min(posted_at)",
        reached=f"greatest(max(posted_at), max(recorded_at) - INTERVAL {feed_lag_hours:d} HOURS)",
    )


def start_overdue_reports(
    spark: SparkSession,
    data_dir: str,
    roster_feed: str,
    report_feed: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    feed_lag_hours: int = 24,
) -> StreamingQuery:
    """Alert on each known site's day that has no report within 48 hours of its first record.

    Each feed must arrive in order, and reports may lag the roster by at most ``feed_lag_hours``. A
    deadline expires once the watermark passes it. The watermark is the greater of the latest report
    time and the latest roster time minus that lag, so alerts still fire when no reports arrive.
    Each micro-batch reads all available data from both feeds, because a size limit would let the
    roster get ahead of the reports.
    """
    channels = CHANNELS.read(spark, data_dir)
    feeds = ROSTER.stream(spark, roster_feed, None), REPORTS.stream(
        spark, report_feed, None
    )
    site_days = _track_site_days(*feeds, channels, feed_lag_hours)
    pending_table = waiting_table(spark, output_dir)
    watermark_table = StoredTable(
        spark, files.join(output_dir, "report_clock"), "reached timestamp_ntz"
    )

    def process_batch(updates: DataFrame, batch_label: str) -> None:
        watermarks = watermark_table.read().union(updates.select("reached"))
        watermark_table.replace(
            summarize(watermarks, [], reached="max(reached)"), batch_label
        )
        is_overdue = coalesce(
            col("deadline") < watermark_table.read().scalar(), lit(False)
        )
        unchanged = skew_join(
            pending_table.read(), prevent_large_broadcast(updates), SITE_DAY_KEY, "anti"
        )
        missing_reports = updates.filter(
            "deadline IS NOT NULL AND (first_report <= deadline) IS NOT TRUE"
        )
        known_site_days = with_site_name(missing_reports, channels, "inner")
        unreported = unchanged.union(known_site_days.select(unchanged.columns))
        _insert_alerts(unreported.filter(is_overdue), output_dir)
        pending_table.replace(unreported.filter(~is_overdue), batch_label)

    return start(
        spark,
        foreach_materialized_batch(site_days, process_batch),
        checkpoint_folder(output_dir, "overdue"),
        trigger,
    )


def close_overdue_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Flush the pending alerts after the feeds have ended, and return all alerts."""
    _insert_alerts(waiting_table(spark, output_dir).read(), output_dir)
    return alert_table(spark, output_dir).read()


def stream_overdue_reports(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay both feeds and return the alerts for workouts with no report within two days."""
    job = partial(start_overdue_reports, spark, data_dir)
    return close_overdue_reports(
        spark, replay(spark, data_dir, [ROSTER, REPORTS], job, num_batches)
    )
