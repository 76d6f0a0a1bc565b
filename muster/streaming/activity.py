"""Streaming roster aggregations: weekly metrics per region and activity spells per member."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.functions.dates import date_parts, in_period
from muster.keys import MEMBER_KEY
from muster.operators.grouping import summarize
from muster.settings import PLAUSIBLE_DATES, RUN_DATE, Period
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
    upsert_into,
)

_REGION_WEEK_KEY = ["region", "week_monday"]
_METRICS = ("posts", "unique_posters", "site_days")
# Sessionization threshold: a longer gap between active days ends an activity spell.
_MAX_GAP_DAYS = 14


def weekly_table(spark: SparkSession, output_dir: str) -> StoredTable:
    schema = "region string, week_monday date, " + ", ".join(
        f"{name} bigint" for name in _METRICS
    )
    return StoredTable(
        spark, files.join(output_dir, "weekly_activity"), schema, _REGION_WEEK_KEY
    )


def start_weekly_activity(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Maintain exact weekly counts of distinct posts, posters and site days per region.

    Each micro-batch increments the stored counts by its new posts and by any posters and site days
    not already seen that week.
    """
    table = weekly_table(spark, output_dir)

    def process_batch(
        new_posts: DataFrame, existing_posts: DataFrame, label: str
    ) -> None:
        new_posts, existing_posts = (
            posts.select("*", *date_parts("week_monday"))
            for posts in (new_posts, existing_posts)
        )

        def select_unseen(metric: str, *key_cols: str) -> DataFrame:
            batch_keys, existing_keys = (
                posts.select(*_REGION_WEEK_KEY, *key_cols).distinct()
                for posts in (new_posts, existing_posts)
            )
            unseen_keys = batch_keys.join(
                existing_keys.hint("merge"), batch_keys.columns, "anti"
            )
            return unseen_keys.selectExpr(*_REGION_WEEK_KEY, f"'{metric}'")

        metric_events = (
            new_posts.selectExpr(*_REGION_WEEK_KEY, "'posts' AS figure")
            .union(select_unseen("unique_posters", "member_id"))
            .union(select_unseen("site_days", "site_id", "bd_date"))
        )
        increments = summarize(
            metric_events,
            _REGION_WEEK_KEY,
            **{n: f"count_if(figure = '{n}')" for n in _METRICS},
        )
        previous_totals = table.read().withColumnsRenamed(
            {name: f"old_{name}" for name in _METRICS}
        )
        total_exprs = (f"{name} + nvl(old_{name}, 0) AS {name}" for name in _METRICS)
        table.merge(
            increments.join(previous_totals, _REGION_WEEK_KEY, "left").selectExpr(
                *_REGION_WEEK_KEY, *total_exprs
            ),
            label=label,
        )

    roster = ROSTER.stream(spark, feed_dir, batch_bytes)
    writer = foreach_new_posts_batch(
        roster, files.join(output_dir, "weekly_activity_posts"), process_batch
    )
    return start(
        spark, writer, checkpoint_folder(output_dir, "weekly_activity"), trigger
    )


def spells_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the spells table. It has one row per member, so merging spells is a simple update."""
    spell_type = "struct<first_date: date, last_date: date, active_days: int>"
    schema = f"region string, member_id string, spells array<{spell_type}>"
    return StoredTable(
        spark, files.join(output_dir, "activity_spells"), schema, MEMBER_KEY
    )


def start_activity_spells(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    period: Period = PLAUSIBLE_DATES,
    trigger: Trigger = AVAILABLE_NOW,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Sessionize activity into spells. Per-member state is bounded by the days in ``period``."""
    roster = ROSTER.stream(spark, feed_dir, batch_bytes)
    roster = roster.filter("member_id IS NOT NULL").filter(in_period(period))
    is_spell_start = f"i = 0 OR datediff(days[i], days[i - 1]) > {_MAX_GAP_DAYS}"
    spells = (
        summarize(roster, MEMBER_KEY, days="sort_array(collect_set(bd_date))")
        .selectExpr(
            "*", f"filter(sequence(0, size(days) - 1), i -> {is_spell_start}) AS starts"
        )
        .selectExpr(
            "*", "array_append(slice(starts, 2, size(starts)), size(days)) AS ends"
        )
        .selectExpr(
            *MEMBER_KEY,
            """zip_with(starts, ends, (s, e) -> struct(days[s] AS first_date,
                                                       days[e - 1] AS last_date,
                                                       e - s AS active_days)) AS spells""",
        )
    )
    writer = upsert_into(spells, spells_table(spark, output_dir))
    return start(
        spark, writer, checkpoint_folder(output_dir, "activity_spells"), trigger
    )


def read_spells(spark: SparkSession, output_dir: str, run_date: date) -> DataFrame:
    """Return one row per spell, flagged ``ended`` if the gap to ``run_date`` exceeds the maximum."""
    spells = (
        spells_table(spark, output_dir).read().selectExpr(*MEMBER_KEY, "inline(spells)")
    )
    return spells.selectExpr(
        "*", f"datediff(DATE '{run_date}', last_date) > {_MAX_GAP_DAYS} AS ended"
    )


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the roster and return weekly posts, unique posters and site days per region."""
    start_job = partial(start_weekly_activity, spark, batch_bytes=None)
    return weekly_table(
        spark, replay(spark, data_dir, [ROSTER], start_job, batches)
    ).read()


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    period: Period = PLAUSIBLE_DATES,
    batches: int = 3,
) -> DataFrame:
    """Replay the roster and return each member's activity spells, split on gaps over two weeks."""
    start_job = partial(start_activity_spells, spark, period=period, batch_bytes=None)
    return read_spells(
        spark, replay(spark, data_dir, [ROSTER], start_job, batches), run_date
    )
