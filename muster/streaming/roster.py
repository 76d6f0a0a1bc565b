"""Streaming upsert that deduplicates a roster feed with duplicate and re-recorded rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from muster.functions.dates import MONTH_KEY, date_parts
from muster.keys import POST_KEY
from muster.operators.grouping import summarize
from muster.plans.fact.roster import LEAD_FLAG_AGG
from muster.sources import files
from muster.sources.store import StoredTable
from muster.sources.tables import ROSTER
from muster.streaming.history import replay
from muster.streaming.runtime import (
    BATCH_BYTES,
    AVAILABLE_NOW,
    Trigger,
    checkpoint_folder,
    foreach_materialized_batch,
    post_table,
    start,
    read_posts_for_dates,
)

_KEY_NOT_NULL = " AND ".join(f"{column} IS NOT NULL" for column in POST_KEY)
# Sort key whose minimum is the latest record, with ties broken by the lowest leader id.
_LEADER_RECENCY_STRUCT = (
    "struct(TIMESTAMP_NTZ '1970-01-01' - recorded_at AS age, leader_id)"
)


def _roster_table(spark: SparkSession, output_dir: str) -> StoredTable:
    latest_ddl = "latest struct<age: interval day to second, leader_id: string>"
    location = files.join(output_dir, "roster")
    return post_table(
        spark, location, "lead_flag boolean", "times_recorded bigint", latest_ddl
    )


def _quarantine_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the append-only quarantine table, with one row per distinct record and batch."""
    schema = (
        "region string, site_id string, bd_date date, member_id string, record string,"
        " batch string, times_recorded bigint"
    )
    location = files.join(output_dir, "roster_quarantine")
    return StoredTable(spark, location, schema, ["record", "batch"])


def start_roster_upsert(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Upsert one row per post, reading only affected months and writing only affected posts."""
    roster = _roster_table(spark, output_dir)
    quarantine = _quarantine_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        updates = summarize(
            batch_df.filter(_KEY_NOT_NULL),
            POST_KEY,
            led=LEAD_FLAG_AGG,
            records="count(*)",
            named=f"min({_LEADER_RECENCY_STRUCT}) FILTER (WHERE leader_id IS NOT NULL)",
        )
        merged = updates.join(
            read_posts_for_dates(batch_df, roster), POST_KEY, "left"
        ).select(
            *POST_KEY,
            *date_parts(*MONTH_KEY),
            expr("led OR lead_flag IS TRUE AS lead_flag"),
            expr("records + nvl(times_recorded, 0) AS times_recorded"),
            expr("least(named, latest) AS latest"),
        )
        roster.merge(merged, label=batch_label)
        invalid = batch_df.filter(f"NOT ({_KEY_NOT_NULL})").withColumn(
            "record", to_json(struct("*"))
        )
        quarantined = summarize(
            invalid, [*POST_KEY, "record"], times_recorded="count(*)"
        )
        quarantine.merge(
            quarantined.withColumn("batch", lit(batch_label)), label=batch_label
        )

    writer = foreach_materialized_batch(
        ROSTER.stream(spark, feed_dir, batch_bytes), upsert_batch
    )
    return start(spark, writer, checkpoint_folder(output_dir, "roster"), trigger)


def read_roster(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current deduplicated roster, with one row per post."""
    return (
        _roster_table(spark, output_dir)
        .read()
        .selectExpr(
            *POST_KEY,
            "lead_flag",
            "times_recorded",
            "latest.leader_id AS latest_leader_id",
        )
    )


def read_quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each distinct ``record`` with a null key column as JSON, with its occurrence count."""
    quarantined = _quarantine_table(spark, output_dir).read()
    return summarize(
        quarantined, [*POST_KEY, "record"], times_recorded="sum(times_recorded)"
    )


def stream_roster_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay all roster rows through the upsert job and return the deduplicated roster."""
    job = partial(start_roster_upsert, spark, batch_bytes=None)
    return read_roster(spark, replay(spark, data_dir, [ROSTER], job, num_batches))
