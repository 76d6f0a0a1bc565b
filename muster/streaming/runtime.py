"""Shared streaming helpers for query startup, micro-batch handling and post deduplication."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from muster.functions.dates import MONTH_KEY, date_parts, build_date_filters
from muster.keys import POST_KEY
from muster.operators.grouping import summarize
from muster.session import overriding
from muster.sources import files
from muster.sources.scratch import materialize, temporary_folder
from muster.sources.store import StoredTable

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}
# Approximate bytes of input files per micro-batch when processing a backlog.
BATCH_BYTES = 8 << 30

# State store defaults, used unless the session config overrides them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start ``writer`` with an on-disk state store, leaving the session config unchanged."""
    settings = {
        name: spark.conf.get(name, default) for name, default in _STATE_SETTINGS.items()
    }
    with overriding(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def checkpoint_folder(output_dir: str, job_name: str) -> str:
    return files.join(output_dir, "checkpoints", job_name)


def upsert_into(updates: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Upsert each micro-batch's updated aggregates into ``table``. Retries are idempotent."""
    return updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )


def foreach_materialized_batch(
    updates: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with each batch's rows or updated aggregates, and a label for writes.

    The batch is materialized first, so the state advances exactly once however often the callback
    reads it, and the callback's joins run as ordinary batch queries with adaptive query execution.
    """
    spark = updates.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark) as temp_dir:
            location = files.join(temp_dir, "updates")
            batch_df.write.parquet(location)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(location),
                f"batch-{batch_id}",
            )

    return updates.writeStream.outputMode("update").foreachBatch(handle_batch)


def post_table(spark: SparkSession, location: str, *extra_columns: str) -> StoredTable:
    """Return a month-partitioned table with one row per post. ``extra_columns`` are DDL strings."""
    key_ddl = "region string, site_id string, bd_date date, member_id string"
    schema = ", ".join([key_ddl, *extra_columns, "year_num int, month_num int"])
    return StoredTable(spark, location, schema, POST_KEY, partition_by=MONTH_KEY)


def read_posts_for_dates(df: DataFrame, posts: StoredTable) -> DataFrame:
    """Read a `post_table` for the dates in ``df``, with a merge hint to prevent a broadcast."""
    return posts.read().filter(" AND ".join(build_date_filters(df))).hint("merge")


def foreach_new_posts_batch(
    roster: DataFrame,
    seen_location: str,
    process_batch: Callable[[DataFrame, DataFrame, str], None],
) -> DataStreamWriter:
    """Call ``process_batch`` with each batch's new posts, their weeks' existing posts, and a label.

    Each new post keeps its earliest ``recorded_at``. Seen posts are tracked in a table at
    ``seen_location``. It is written last, so a batch retried before then gets the same new posts.
    """
    spark = roster.sparkSession
    seen_table = post_table(spark, seen_location)

    def handle_batch(batch_df: DataFrame, batch_label: str) -> None:
        if seen_table.has(batch_label):
            return
        weeks = batch_df.select(*date_parts("week_monday")).distinct()
        days = weeks.selectExpr(
            "explode(sequence(week_monday, week_monday + 6)) AS bd_date"
        )
        existing_posts = read_posts_for_dates(days, seen_table)
        posts = summarize(batch_df, POST_KEY, recorded_at="min(recorded_at)")
        with temporary_folder(spark) as temp_dir:
            new_posts = materialize(
                posts.join(existing_posts, POST_KEY, "anti"), temp_dir
            )
            process_batch(new_posts, existing_posts, batch_label)
            seen_table.merge(
                new_posts.select("*", *date_parts(*MONTH_KEY)), label=batch_label
            )

    return foreach_materialized_batch(
        roster.dropna(subset=POST_KEY).select(*POST_KEY, "recorded_at"), handle_batch
    )
