"""Streaming ingestion of reports into attendance rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.functions.kinds import is_standard
from muster.plans.fact.attendance import with_rejection_reason
from muster.plans.fact.directories import flatten_accounts, with_site_id
from muster.plans.fact.reports import explode_tags, with_parsed_text
from muster.sources import files
from muster.sources.tables import ACCOUNTS, CHANNELS, REPORTS
from muster.streaming.history import replay
from muster.streaming.runtime import (
    BATCH_BYTES,
    AVAILABLE_NOW,
    Trigger,
    checkpoint_folder,
    start,
)

_TABLE = "report_attendance"
_SCHEMA = (
    "backblast_id bigint, member_id string, region string, member string, site string,"
    " site_id string, bd_date date, lead_flag boolean, standard_flag boolean, reason string,"
    " status string"
)


def start_report_ingest(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Append one row per tag of each incoming report, using the lookup tables in ``data_dir``.

    Accepted and quarantined rows are two partitions of one file sink, so each micro-batch commits
    both atomically.
    """
    parsed = with_parsed_text(REPORTS.stream(spark, feed_dir, batch_bytes))
    tags = explode_tags(with_site_id(parsed, CHANNELS.read(spark, data_dir)))
    attendance = (
        with_rejection_reason(tags, flatten_accounts(ACCOUNTS.read(spark, data_dir)))
        .withColumn("standard_flag", is_standard())
        .selectExpr(
            "backblast_id",
            "member_id",
            "region",
            "member",
            "site",
            "site_id",
            "bd_date",
            "lead_flag",
            "standard_flag",
            "reason",
            "if(reason IS NULL, 'accepted', 'quarantined') AS status",
        )
    )
    writer = attendance.writeStream.format("parquet").partitionBy("status")
    writer = writer.option("path", files.join(output_dir, _TABLE))
    return start(spark, writer, checkpoint_folder(output_dir, _TABLE), trigger)


def _read_by_status(spark: SparkSession, output_dir: str, status: str) -> DataFrame:
    df = spark.read.schema(_SCHEMA).parquet(files.join(output_dir, _TABLE))
    return df.filter(df.status == status).drop("status")


def read_accepted(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the accepted attendance rows ingested so far."""
    return _read_by_status(spark, output_dir, "accepted").drop("reason")


def read_quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the tags quarantined for a missing name or date, with the rejection ``reason``."""
    return _read_by_status(spark, output_dir, "quarantined")


def stream_report_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay all reports through the ingest job and return the accepted attendance rows."""
    job = partial(start_report_ingest, spark, data_dir, batch_bytes=None)
    return read_accepted(spark, replay(spark, data_dir, [REPORTS], job, num_batches))
