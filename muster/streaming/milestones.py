"""Detect yearly post milestones in the roster stream and emit each exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from muster.functions.dates import date_parts
from muster.operators.grouping import summarize
from muster.plans.awards.rules import POSTS, RULES
from muster.sources import files
from muster.sources.store import StoredTable
from muster.sources.tables import ROSTER
from muster.streaming.history import replay
from muster.streaming.runtime import (
    BATCH_BYTES,
    AVAILABLE_NOW,
    Trigger,
    checkpoint_folder,
    foreach_new_posts_batch,
    start,
)

MILESTONES = [rule.threshold for rule in RULES if rule.measure == POSTS]

_MEMBER_YEAR_KEY = ["region", "member_id", "year_num"]
_KEY_SCHEMA = "region string, member_id string, year_num int"


def milestone_outbox(spark: SparkSession, output_dir: str) -> StoredTable:
    schema = f"{_KEY_SCHEMA}, milestone int, reached_on date"
    key_cols = [*_MEMBER_YEAR_KEY, "milestone"]
    return StoredTable(
        spark, files.join(output_dir, "milestone_outbox"), schema, key_cols
    )


def start_milestone_awards(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Append each milestone to the outbox in the micro-batch where it is reached.

    Files must arrive in ``recorded_at`` order.
    """
    outbox = milestone_outbox(spark, output_dir)
    totals_table = StoredTable(
        spark,
        files.join(output_dir, "yearly_posts"),
        f"{_KEY_SCHEMA}, posts bigint",
        _MEMBER_YEAR_KEY,
    )

    def process_batch(
        new_posts: DataFrame, _existing_posts: DataFrame, label: str
    ) -> None:
        dated_posts = new_posts.select(
            "*", *date_parts("year_num"), expr("date(recorded_at) reached_on")
        )
        daily_counts = summarize(
            dated_posts, [*_MEMBER_YEAR_KEY, "reached_on"], gained="count(*)"
        )
        running_count = F.sum("gained").over(
            Window.partitionBy(*_MEMBER_YEAR_KEY).orderBy("reached_on")
        )
        previous_totals = totals_table.read().hint("merge")
        running_totals = daily_counts.withColumn("so_far", running_count).join(
            previous_totals, _MEMBER_YEAR_KEY, "left"
        )
        running_totals = running_totals.withColumn(
            "posts", expr("nvl(posts, 0) + so_far")
        )
        candidates = running_totals.withColumn("milestone", explode(lit(MILESTONES)))
        # Commit the totals last, so a batch retried before that commit finds the same milestones.
        outbox.merge(
            candidates.filter("milestone BETWEEN posts - gained + 1 AND posts"),
            label=label,
        )
        totals_table.merge(
            summarize(running_totals, _MEMBER_YEAR_KEY, posts="max(posts)"), label=label
        )

    roster = ROSTER.stream(spark, feed_dir, batch_bytes)
    writer = foreach_new_posts_batch(
        roster, files.join(output_dir, "milestone_posts"), process_batch
    )
    return start(spark, writer, checkpoint_folder(output_dir, "milestones"), trigger)


def stream_milestone_awards(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the roster and return the yearly post milestones with the date each was reached."""
    start_job = partial(start_milestone_awards, spark, batch_bytes=None)
    return milestone_outbox(
        spark, replay(spark, data_dir, [ROSTER], start_job, batches)
    ).read()
