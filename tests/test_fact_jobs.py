"""Tests for fact table builds, corrections, incremental refreshes and downstream reports."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from muster import queries
from muster.jobs.fact import store_fact
from muster.jobs.refresh import refresh_fact
from muster.plans.fact.attendance import FactSources, build_fact
from muster.plans.fact.stored import Batch, StoredFact
from muster.session import overriding
from muster.settings import RUN_DATE, Period
from muster.sources.store import read_published
from tests.rows import (
    REGION,
    account,
    channels,
    day,
    make_post,
    make_report,
    make_report_text,
)
from tests.support import (
    SimulatedInterruption,
    get_initial_plan,
    stopping_at_write,
    to_sorted_tuples,
    write_table,
    write_tables,
)

TEXT = make_report_text("ann", "bob", "ghost", extra="Points: 5")
FIRST_REPORT = make_report(
    1, "2022-12-05", TEXT, at="2022-12-20", pax_count=4, fng_count=1
)


@pytest.fixture
def club(tmp_path):
    return write_tables(
        tmp_path / "data",
        backblasts=[FIRST_REPORT],
        bd_attendance=[
            make_post("cy", "2022-12-05"),
            make_post("bob", "2022-12-06", "lake", leader="ann"),
            make_post("bob", "2022-12-06", "lake", leader="bob", at="2022-12-21"),
            make_post("cy", "2022-12-06", "lake", leader="ann", at="2022-12-21"),
            make_post("dee", "2022-11-06", "lake"),
        ],
        member_list=[account(name) for name in ("ann", "bob", "cy", "dee")],
        channel_list=channels("hill", "lake"),
        q_fixes=[{"pax": "Cy", "region": REGION, "bd_date": day("2022-12-06")}] * 2,
    )


def collect_core_columns(fact_df):
    return to_sorted_tuples(
        fact_df.select("workout_id", "member", "pax_count", "lead_flag", "home_site")
    )


EXPECTED_FACT_ROWS = [
    ("1", "Ann", 4, True, "ao-hill"),
    ("1", "Bob", 4, False, "ao-hill"),
    ("lake:2022-11-06", "Dee", 1, False, "unknown"),
    ("lake:2022-12-06", "Bob", 2, True, "ao-hill"),
    ("lake:2022-12-06", "Cy", 2, True, "ao-lake"),
]


def test_rerun_overwrites_stored_tables(spark, club, out):
    for _ in range(2):
        assert (
            collect_core_columns(queries.attendance_fact(spark, club, out))
            == EXPECTED_FACT_ROWS
        )
    stored_df = (
        StoredFact(spark, out)
        .read()
        .select("source", "points", "report_text")
        .distinct()
    )
    assert to_sorted_tuples(stored_df) == [("roster", None, None), ("text", "5", TEXT)]
    assert read_published(spark, out, "member_directory").count() == 4
    assert read_published(spark, out, "site_directory").count() == 2


def test_corrections_merge_is_idempotent(spark, club, out):
    changed_df = queries.fact_corrections_merge(spark, club, out)
    assert to_sorted_tuples(changed_df) == [
        ("lake:2022-12-06", "cy", REGION, "Cy", day("2022-12-06"), True)
    ]
    assert queries.fact_corrections_merge(spark, club, out).isEmpty()
    assert collect_core_columns(StoredFact(spark, out).read()) == EXPECTED_FACT_ROWS


def test_region_reports_read_stored_fact(spark, club, empty_dir, out):
    queries.attendance_fact(spark, club, out)
    weeks = Period(day("2022-12-05"), day("2022-12-05"))
    summary_df = queries.region_weekly_summary(
        spark, empty_dir, out, weeks, fact_dir=out
    )
    assert to_sorted_tuples(summary_df) == [
        (REGION, day("2022-12-05"), 2, 6, 1, 4, 3.0, 1.5)
    ]
    queries.cross_region_post_counts(spark, empty_dir, out, year=2022, fact_dir=out)
    (export_file,) = Path(out, "post_counts", "2022").rglob("*.csv")
    header, *lines = export_file.read_text().splitlines()
    assert header.startswith("region,member,standard_home,") and len(lines) == 4


def test_queries_use_stored_fact_only_when_fact_dir_is_set(spark, club, out):
    derived_rows = to_sorted_tuples(queries.recent_newcomers(spark, club))
    queries.attendance_fact(spark, club, club, run_date=day("2030-01-01"))
    newcomers_df = queries.recent_newcomers(spark, club, fact_dir=club)
    assert all("attendance_fact" in file for file in newcomers_df.inputFiles())
    assert len(derived_rows) == 3 and to_sorted_tuples(newcomers_df) == derived_rows
    assert not any(
        "attendance_fact" in f for f in queries.home_site(spark, club).inputFiles()
    )
    with pytest.raises(FileNotFoundError):
        queries.home_site(spark, club, fact_dir=out)


def test_incremental_refresh_is_visible_to_queries(spark, club, out):
    queries.attendance_fact(spark, club, out)
    new_report = make_report(2, "2022-12-28", make_report_text("dee"), "ao-lake")
    write_table(
        Path(club, "backblasts.parquet"), "backblasts", [FIRST_REPORT, new_report]
    )
    queries.fact_incremental_refresh(spark, club, out, cutoffs=[datetime.max])
    home_sites_df = queries.home_site(spark, club, fact_dir=out)
    assert to_sorted_tuples(home_sites_df)[-1] == ("dee", REGION, "ao-lake", 1, 1)
    inserted_df = StoredFact(spark, out).read().filter("first_batch = 2")
    assert to_sorted_tuples(inserted_df.select("member", "report_text")) == [
        ("Dee", make_report_text("dee"))
    ]


@pytest.mark.parametrize(("weeks", "home"), [(8, "unknown"), (9, "ao-lake")])
def test_home_site_window_is_configurable(spark, club, weeks, home):
    for query in (queries.attendance_fact, queries.home_site):
        result_df = query(spark, club, home_weeks=weeks)
        assert result_df.filter("member_id = 'dee'").first().home_site == home


def test_unbounded_refresh_sets_watermark_just_after_latest_record(spark, club, out):
    table = StoredFact(spark, out)
    for _ in range(2):
        refresh_fact(FactSources.read(spark, club), out, datetime.max, RUN_DATE)
    assert collect_core_columns(table.read()) == EXPECTED_FACT_ROWS
    assert table.last_batch() == Batch(1, datetime(2022, 12, 21, microsecond=1))


def test_late_arriving_rows_replace_and_update_stored_rows(spark, club, out):
    table = StoredFact(spark, out)
    sources = FactSources.read(spark, club)
    refresh_fact(sources, out, datetime(2022, 12, 10), RUN_DATE)
    first_batch_rows = [
        ("hill:2022-12-05", "Cy", 1, False, "ao-hill"),
        ("lake:2022-11-06", "Dee", 1, False, "unknown"),
        ("lake:2022-12-06", "Bob", 1, False, "ao-lake"),
    ]
    with stopping_at_write(1), pytest.raises(SimulatedInterruption):
        refresh_fact(sources, out, datetime(2023, 1, 1), RUN_DATE)
    assert collect_core_columns(table.read()) == first_batch_rows

    for cutoff in (datetime(2023, 1, 1), datetime(2023, 1, 1), datetime(2022, 12, 10)):
        refresh_fact(sources, out, cutoff, RUN_DATE)
    assert collect_core_columns(table.read()) == EXPECTED_FACT_ROWS
    batches_df = table.read().select("workout_id", "member_id", "first_batch")
    assert [batch for *_, batch in to_sorted_tuples(batches_df)] == [2, 2, 1, 1, 2]
    assert table.last_batch() == Batch(2, datetime(2023, 1, 1))


def test_incremental_refresh_matches_full_rebuild_after_each_batch(
    spark, messy_dir, out
):
    table = StoredFact(spark, out)
    sources = FactSources.read(spark, messy_dir)
    for cutoff in (
        datetime(2022, 11, 20),
        datetime(2022, 12, 20, 12),
        datetime(2023, 1, 20),
    ):
        refresh_fact(sources, out, cutoff, cutoff.date())
        sources_at_cutoff = replace(
            sources,
            reports=sources.reports.filter(f"posted_at < TIMESTAMP_NTZ '{cutoff}'"),
            roster=sources.roster.filter(f"recorded_at < TIMESTAMP_NTZ '{cutoff}'"),
        )
        rebuilt_df = build_fact(sources_at_cutoff, cutoff.date())
        assert to_sorted_tuples(
            table.read().select(rebuilt_df.columns)
        ) == to_sorted_tuples(rebuilt_df)


def test_rebuild_interrupted_before_writing_home_sites_keeps_previous_fact(
    spark, club, empty_dir, out
):
    store_fact(FactSources.read(spark, club), out, RUN_DATE)
    with stopping_at_write(1), pytest.raises(SimulatedInterruption):
        store_fact(FactSources.read(spark, empty_dir), out, RUN_DATE)
    assert collect_core_columns(StoredFact(spark, out).read()) == EXPECTED_FACT_ROWS


def test_csv_export_stays_small_when_attendees_share_report_text(spark, tmp_path, out):
    names = [f"m{number}" for number in range(200)]
    text = make_report_text(*names)
    data_dir = write_tables(
        tmp_path / "data",
        backblasts=[make_report(1, "2022-12-05", text)],
        member_list=list(map(account, names)),
    )
    lengths_df = queries.fact_csv_handoff(spark, data_dir, out).select("text_chars")
    assert to_sorted_tuples(lengths_df) == [(len(text),)] * len(names)
    total_bytes = sum(file.stat().st_size for file in Path(out).rglob("part-*"))
    assert total_bytes < len(names) * len(text) / 10


def test_large_change_sets_avoid_sort_merge_join(spark, club, out):
    cutoffs = [datetime(2022, 12, 10), datetime(2022, 12, 21), datetime.max]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        refreshed_df = queries.fact_incremental_refresh(
            spark, club, out, cutoffs=cutoffs
        )
        assert "SortMergeJoin" not in get_initial_plan(refreshed_df)
        assert collect_core_columns(StoredFact(spark, out).read()) == EXPECTED_FACT_ROWS
