"""Tests for digests, awards and message delivery, focusing on idempotency and failure recovery."""

import csv
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from muster import queries
from muster.jobs.awards import grant_awards, ledger_table
from muster.jobs.delivery import make_client_sender, deliver, make_folder_sender
from muster.jobs.digest import queue_digests
from muster.jobs.outbox import outbox_table
from muster.settings import RUN_DATE, Thresholds
from muster.sources.store import read_published
from muster.sources.tables import SITE_LEADERS
from tests.rows import REGION, account, channels, make_report, make_report_text
from tests.support import (
    SimulatedInterruption,
    stopping_at_write,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def club(tmp_path_factory):
    """Write tables where Ann leads weekly, Bob lapses after one week and Cy last led in October."""
    workouts = [
        ("2022-10-03", make_report_text("cy")),
        (
            "2022-12-05",
            make_report_text("ann", "bob", "cy", extra="Achievement: night_owl"),
        ),
        *((f"2022-12-{n}", make_report_text("ann", "cy")) for n in (12, 19, 26)),
    ]
    leaders = [
        ("ao-hill", "Lee", "lee"),
        ("ao-lake", None, "lee"),
        ("ao-hill", None, "max"),
    ]
    codes = ["night_owl", "leader_of_men"]
    return write_tables(
        tmp_path_factory.mktemp("club"),
        backblasts=[
            make_report(report_id, *workout)
            for report_id, workout in enumerate(workouts)
        ],
        member_list=[account(name) for name in ("ann", "bob", "cy")],
        channel_list=channels("hill"),
        site_qs=[
            {"region": REGION, "ao": a, "site_q": n, "user_id": u}
            for a, n, u in leaders * 2
        ],
        achievement_list=[
            {"list_pos": n, "code": c, "name": c} for n, c in enumerate(codes)
        ],
        awarded_table=[
            {"pax_id": "ann", "retired_awarded": True, "night_owl_awarded": False},
            {"pax_id": "bob", "night_owl_awarded": True},
        ],
    )


@pytest.fixture(scope="module")
def fact(spark, club):
    return queries.attendance_fact(spark, club)


def read_queued_messages(spark, out):
    return to_sorted_tuples(
        outbox_table(spark, out).read().select("kind", "subject", "items")
    )


EXPECTED_DIGESTS = [
    ("digest", "lee", 2),
    ("digest", "max", 2),
    ("summary", "digests", 2),
]
EXPECTED_AWARDS = [
    ("award", "ann:leader_of_men", 1),
    ("award", "ann:night_owl", 1),
    ("award", "cy:night_owl", 1),
    ("summary", "awards", 3),
]


def test_digest_rerun_leaves_one_digest_per_leader(spark, club, out):
    for _ in range(2):
        digests_df = queries.weekly_digest_run(spark, club, out)
    assert to_sorted_tuples(
        digests_df.select("recipient_id", "leader_name", "lapsed", "idle")
    ) == [
        ("lee", "Lee", ["Bob"], ["Cy (90 days since last Q)"]),
        ("max", None, ["Bob"], ["Cy (90 days since last Q)"]),
    ]
    assert read_queued_messages(spark, out) == EXPECTED_DIGESTS
    summary_df = read_published(spark, out, "digest_summary/2023-01-01")
    assert to_sorted_tuples(summary_df) == [
        (REGION, "lee", "Lee", 2),
        (REGION, "max", None, 2),
    ]


def test_rerun_with_new_thresholds_removes_stale_digests(spark, club, fact, out):
    leaders_df = SITE_LEADERS.read(spark, club)
    queue_digests(fact, leaders_df, out, RUN_DATE)
    queue_digests(
        fact, leaders_df, out, RUN_DATE, Thresholds(quiet_weeks=4, idle_weeks=13)
    )
    assert read_queued_messages(spark, out) == [("summary", "digests", 0)]


@pytest.mark.parametrize("job", [queries.weekly_digest_run, queries.awards_run])
def test_no_messages_are_queued_from_stale_fact(spark, club, out, tmp_path, job):
    queries.attendance_fact(spark, club, out)
    with pytest.raises(AnalysisException):
        job(spark, str(tmp_path / "missing"), out)
    assert read_queued_messages(spark, out) == []


def test_awards_are_numbered_and_announced_once(spark, club, out):
    awards_df = queries.awards_run(spark, club, out)
    assert queries.awards_run(spark, club, out).isEmpty()
    assert to_sorted_tuples(awards_df.select("member_id", "code", "award_no")) == [
        ("ann", "leader_of_men", 3),
        ("ann", "night_owl", 2),
        ("cy", "night_owl", 1),
    ]
    assert read_queued_messages(spark, out) == EXPECTED_AWARDS


def test_award_run_recovers_from_interruption_at_any_write(spark, club, fact, out):
    for write_number in count(1):
        output_dir = f"{out}-{write_number}"
        try:
            with stopping_at_write(write_number):
                grant_awards(fact, club, output_dir, 2022, RUN_DATE)
        except SimulatedInterruption:
            grant_awards(fact, club, output_dir, 2022, RUN_DATE)
            assert read_queued_messages(spark, output_dir) == EXPECTED_AWARDS
            assert ledger_table(spark, output_dir).read().count() == 5
        else:
            break
    assert write_number > 2


def test_ledger_export_includes_new_members_and_codes(spark, club, out):
    queries.award_ledger_upsert(spark, club, out)
    csv_files = Path(out, "award_ledger_csv").rglob("*.csv")
    rows = [
        row
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert {
        row["pax_id"]: {name for name in row if row[name] == "true"} for row in rows
    } == {
        "ann": {"retired_awarded", "night_owl_awarded", "leader_of_men_awarded"},
        "bob": {"night_owl_awarded"},
        "cy": {"night_owl_awarded"},
    }


@pytest.fixture
def full_outbox(spark, club, fact, out):
    queue_digests(fact, SITE_LEADERS.read(spark, club), out, RUN_DATE)
    grant_awards(fact, club, out, 2022, RUN_DATE)
    return out


def test_delivery_resumes_after_each_failed_batch(spark, full_outbox):
    sent, call_counter = [], count()

    def flaky_send(batch_df):
        if next(call_counter) % 2:
            raise SimulatedInterruption
        sent.extend(to_sorted_tuples(batch_df.select("kind", "subject", "items")))

    while True:
        try:
            log_df = deliver(spark, full_outbox, flaky_send, wave_size=2)
        except SimulatedInterruption:
            continue
        break
    assert sorted(sent) == sorted(EXPECTED_AWARDS + EXPECTED_DIGESTS)
    assert to_sorted_tuples(log_df.select("kind", "subject", "items")) == sorted(sent)
    assert [kind for kind, *_ in sent[-2:]] == ["summary", "summary"]


def test_chat_client_receives_all_messages(spark, full_outbox, tmp_path):
    def connect():
        return lambda row: (tmp_path / f"{row.message_id}.txt").write_text(row.message)

    log_df = deliver(spark, full_outbox, make_client_sender(connect))
    received = sorted((file.stem, file.read_text()) for file in tmp_path.glob("*.txt"))
    assert len(received) == 7 and received == to_sorted_tuples(
        log_df.select("message_id", "message")
    )


def test_delivery_compacts_log_once_regardless_of_batch_count(spark, out, monkeypatch):
    monkeypatch.setattr("muster.sources.store._MAX_CHANGE_SETS", 2)
    outbox = outbox_table(spark, out)
    messages_df = spark.range(50).selectExpr(
        "string(id) AS message_id", "'award' AS kind"
    )
    outbox.merge(messages_df.to(outbox.struct()))
    log_df = deliver(spark, out, make_folder_sender(spark, f"{out}/sent"), wave_size=10)
    assert to_sorted_tuples(log_df) == to_sorted_tuples(outbox.read())
    assert len(list(Path(out, "delivery_log").iterdir())) == 5 + 1
    assert len(list(Path(out, "sent").iterdir())) == 5
