"""Tests for streaming jobs with uneven micro-batches, out-of-order data and restarts."""

import os
import random
import time
from datetime import date, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from muster import definitions
from muster.settings import RUN_DATE
from muster.streaming import activity, milestones, overdue, reports, roster
from tests.rows import channels, day, make_post, make_report
from tests.support import (
    assert_same_table,
    run_sql,
    stopping_at_write,
    to_sorted_tuples,
    write_table,
    write_tables,
)


class Feed:
    """Streaming input directory for a single source table."""

    def __init__(self, base_dir, table_name):
        self.folder = base_dir / table_name
        self.table = table_name
        self.numbers = count()
        self.path = str(self.folder)
        self.folder.mkdir(parents=True)

    def add(self, rows):
        file_index = next(self.numbers)
        write_table(file := self.folder / f"{file_index}.parquet", self.table, rows)
        # Spark processes files in modification time order, and rapid writes can share a timestamp.
        os.utime(file, (time.time() + file_index,) * 2)


def split_into_batches(data_dir, table_name, sort_col=None):
    """Split a table's rows into two uneven batches, in random order or sorted by ``sort_col``."""
    rows = run_sql(data_dir, f"FROM {table_name}").to_pylist()
    random.Random(1).shuffle(rows)
    if sort_col:
        rows.sort(key=lambda row: row[sort_col])
    split_index = len(rows) * 3 // 5
    return rows[:split_index], rows[split_index:]


# Job name -> (start function, result reader, table writes per batch, required sort column).
ROSTER_JOBS = {
    "stream_roster_upsert": (
        roster.start_roster_upsert,
        roster.read_roster,
        2,
        None,
    ),
    "stream_weekly_activity": (
        activity.start_weekly_activity,
        lambda spark, out: activity.weekly_table(spark, out).read(),
        2,
        None,
    ),
    "stream_activity_spells": (
        activity.start_activity_spells,
        partial(activity.read_spells, run_date=RUN_DATE),
        1,
        None,
    ),
    "stream_milestone_awards": (
        milestones.start_milestone_awards,
        lambda spark, out: milestones.milestone_outbox(spark, out).read(),
        3,
        "recorded_at",
    ),
}


@pytest.mark.parametrize("name", ROSTER_JOBS)
def test_batch_is_applied_exactly_once_when_interrupted_after_any_write(
    spark, messy_dir, tmp_path, out, name
):
    start_stream, read_result, num_writes, sort_col = ROSTER_JOBS[name]
    feed = Feed(tmp_path, "bd_attendance")
    first_batch, second_batch = split_into_batches(messy_dir, "bd_attendance", sort_col)
    feed.add(first_batch)
    start_stream(spark, feed.path, out).awaitTermination()
    feed.add(second_batch)
    for _ in range(num_writes):
        with stopping_at_write(1, after=True), pytest.raises(StreamingQueryException):
            start_stream(spark, feed.path, out).awaitTermination()
    start_stream(spark, feed.path, out).awaitTermination()
    assert_same_table(
        read_result(spark, out), run_sql(messy_dir, definitions.build_statement(name))
    )


@pytest.mark.parametrize("name", sorted(set(ROSTER_JOBS) - {"stream_activity_spells"}))
def test_backlog_is_processed_in_multiple_stateless_batches(
    spark, messy_dir, tmp_path, out, name
):
    start_stream, read_result, _, sort_col = ROSTER_JOBS[name]
    feed = Feed(tmp_path, "bd_attendance")
    for batch in split_into_batches(messy_dir, "bd_attendance", sort_col):
        feed.add(batch)
    query = start_stream(spark, feed.path, out, batch_bytes=1)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]
    assert_same_table(
        read_result(spark, out), run_sql(messy_dir, definitions.build_statement(name))
    )


def test_batch_reads_only_affected_month_partitions(spark, monkeypatch, tmp_path, out):
    monkeypatch.setattr("muster.sources.store._MAX_CHANGE_SETS", 1)
    feed = Feed(tmp_path, "bd_attendance")
    feed.add(
        [make_post("ann", "2022-03-01"), make_post("ann", "2022-04-01", leader="bob")]
    )
    roster.start_roster_upsert(spark, feed.path, out).awaitTermination()
    monkeypatch.undo()
    (march_file,) = Path(out, "roster").glob(
        "*-full/year_num=2022/month_num=3/*.parquet"
    )
    march_file.write_text("damaged on purpose")
    feed.add([make_post("ann", "2022-04-01", leader="ann", at="2022-05-01")])
    roster.start_roster_upsert(spark, feed.path, out).awaitTermination()
    changes_df = spark.read.parquet(str(max(Path(out, "roster").iterdir())))
    assert to_sorted_tuples(changes_df.select("lead_flag", "times_recorded")) == [
        (True, 2)
    ]


def test_running_stream_updates_weekly_activity(spark, tmp_path, out):
    feed = Feed(tmp_path, "bd_attendance")
    query = activity.start_weekly_activity(
        spark, feed.path, out, {"processingTime": "0 seconds"}
    )
    try:
        for member, expected_counts in [
            ("ann", (1, 1, 1)),
            ("ann", (1, 1, 1)),
            ("bob", (2, 2, 1)),
        ]:
            feed.add([make_post(member, "2022-03-01")] * 2)
            query.processAllAvailable()
            (weekly_row,) = to_sorted_tuples(activity.weekly_table(spark, out).read())
            assert weekly_row[2:] == expected_counts
    finally:
        query.stop()


def test_roster_rows_with_a_null_key_are_quarantined(spark, tmp_path, out):
    feed = Feed(tmp_path, "bd_attendance")
    for _ in range(2):
        feed.add(
            [
                make_post(None, "2022-03-01"),
                make_post("ann", None),
                make_post("ann", "2022-03-01"),
            ]
        )
        roster.start_roster_upsert(spark, feed.path, out).awaitTermination()
    quarantined_df = roster.read_quarantined(spark, out).select(
        "member_id", "times_recorded"
    )
    assert to_sorted_tuples(quarantined_df) == [("ann", 2), (None, 2)]
    assert roster.read_roster(spark, out).count() == 1


def test_every_mention_is_either_ingested_or_quarantined(
    spark, messy_dir, tmp_path, out
):
    feed = Feed(tmp_path, "backblasts")
    for batch in [*split_into_batches(messy_dir, "backblasts"), []]:
        feed.add(batch)
        reports.start_report_ingest(spark, messy_dir, feed.path, out).awaitTermination()
    expected = run_sql(messy_dir, definitions.build_statement("stream_report_ingest"))
    assert_same_table(reports.read_accepted(spark, out), expected)
    rejected_sql = f"""SELECT workout_id::BIGINT, member_id, reason
                   FROM ({definitions.build_statement("rejected_attendance")}) WHERE source = 'text'"""
    quarantined_df = reports.read_quarantined(spark, out).select(
        "backblast_id", "member_id", "reason"
    )
    assert to_sorted_tuples(quarantined_df) == to_sorted_tuples(
        run_sql(messy_dir, rejected_sql)
    )


def test_milestone_is_emitted_in_batch_that_reaches_threshold(spark, tmp_path, out):
    feed = Feed(tmp_path, "bd_attendance")
    posts = [
        make_post("ann", str(date(2022, 1, 1) + timedelta(days=n))) for n in range(24)
    ]
    duplicate, late_post = (
        make_post("ann", bd_date, at="2023-02-01")
        for bd_date in ("2022-01-01", "2022-12-31")
    )
    awards = [("ann", 2022, 25, day("2023-02-01"))]
    for batch, expected in [
        (posts, []),
        ([duplicate], []),
        ([late_post], awards),
        ([late_post], awards),
    ]:
        feed.add(batch)
        milestones.start_milestone_awards(spark, feed.path, out).awaitTermination()
        assert (
            to_sorted_tuples(
                milestones.milestone_outbox(spark, out).read().drop("region")
            )
            == expected
        )


def test_overdue_alert_waits_for_deadline_and_allowed_lateness(spark, tmp_path, out):
    sites = ["early", "just-in-time", "late", "never", "pending"]
    data_dir = write_tables(tmp_path / "data", channel_list=channels(*sites))
    post_feed = Feed(tmp_path, "bd_attendance")
    report_feed = Feed(tmp_path, "backblasts")
    paths = (data_dir, post_feed.path, report_feed.path, out)
    start_stream = partial(
        overdue.start_overdue_reports, spark, *paths, feed_lag_hours=30 * 24
    )

    def run_and_get_alerted_sites():
        start_stream().awaitTermination()
        return sorted(
            row.site_id for row in overdue.alert_table(spark, out).read().collect()
        )

    post_feed.add(
        [make_post("ann", "2022-03-01", site) for site in [*sites[:4], "unlisted"]]
    )
    post_feed.add([make_post("ann", "2022-03-20", "pending")])
    report_feed.add([make_report(1, "2022-03-01", None, "ao-early", at="2021-01-01")])
    assert run_and_get_alerted_sites() == []
    report_feed.add(
        [make_report(2, "2022-03-01", None, "ao-just-in-time", at="2022-03-03")]
    )
    assert run_and_get_alerted_sites() == []
    report_feed.add(
        [make_report(3, "2022-03-01", None, "ao-late", at="2022-03-03T00:00:01")]
    )
    with stopping_at_write(2, after=True), pytest.raises(StreamingQueryException):
        start_stream().awaitTermination()
    post_feed.add([make_post("bob", "2022-03-01", "never", at="2022-04-01")])
    assert run_and_get_alerted_sites() == ["late", "never"]
    assert to_sorted_tuples(
        overdue.close_overdue_reports(spark, out).select("site_id", "due_on")
    ) == [
        ("late", day("2022-03-03")),
        ("never", day("2022-03-03")),
        ("pending", day("2022-03-22")),
    ]


def test_alerts_are_emitted_when_report_stream_is_idle(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "data", channel_list=channels("hill"))
    post_feed = Feed(tmp_path, "bd_attendance")
    report_feed = Feed(tmp_path, "backblasts")
    post_feed.add(
        [
            make_post("ann", bd_date)
            for bd_date in ("2022-03-01", "2022-08-28", "2022-08-29", "2022-09-01")
        ]
    )
    overdue.start_overdue_reports(
        spark, data_dir, post_feed.path, report_feed.path, out
    ).awaitTermination()
    alerts_df = overdue.alert_table(spark, out).read().select("due_on")
    assert to_sorted_tuples(alerts_df) == [(day("2022-03-03"),), (day("2022-08-30"),)]
