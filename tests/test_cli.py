"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from muster import queries
from muster.cli import build_parser, main
from muster.settings import Period, Thresholds
from muster.sources.store import read_published
from muster.streaming.roster import read_roster
from tests.rows import day, make_post
from tests.support import to_sorted_tuples, write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("muster.cli.build_session", lambda name: spark)


def parse(command_line):
    return build_parser().parse_args(
        [*command_line.split(), "--data-dir=in", "--output-dir=out"]
    )


def test_options_are_parsed_by_type():
    digest_args = parse(
        "weekly_digest_run --run-date 2022-05-01 --thresholds quiet_weeks=3,idle_posts=9"
    )
    assert digest_args.run_date == day("2022-05-01")
    assert digest_args.thresholds == Thresholds(quiet_weeks=3, idle_posts=9)
    refresh_args = parse(
        "fact_incremental_refresh --run-date 2022-05-01 --cutoffs 2022-05-01T06:00"
    )
    assert refresh_args.cutoffs == [datetime(2022, 5, 1, 6)]
    home_site_args = parse(
        "home_site --run-date 2022-05-01 --home-weeks 4 --fact-dir kept"
    )
    assert (home_site_args.home_weeks, home_site_args.fact_dir) == (4, "kept")
    pull_args = parse(
        "pull_regions --databases dump --run-date 2022-05-01 --regions club_a,club_b"
        " --table-names backblasts=reports"
    )
    assert (pull_args.databases.folder, pull_args.regions) == (
        "dump",
        ["club_a", "club_b"],
    )
    assert pull_args.table_names == {"backblasts": "reports"}


@pytest.mark.parametrize(
    "line",
    [
        "awards_run --year 2022 --ledger-year 2022",
        "awards_run --run-date 2023-01-01 --ledger-year 2022",
        "awards_run --run-date 2023-01-01 --year 2022",
        "weekly_counts --period 2021-01-01",
        "lapse_history --thresholds quiet_weeks=0",
        "lapse_history --thresholds loud_weeks=1",
    ],
)
def test_rejects_missing_and_invalid_options(line):
    with pytest.raises(SystemExit):
        parse(line)


def test_help_lists_every_query():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in queries.__all__)


def test_query_result_is_published_under_query_name(spark, messy_dir, out):
    dir_args = ["--data-dir", messy_dir, "--output-dir", out]
    main(["weekly_counts", *dir_args, "--period", "2022-01-01..2022-12-31"])
    expected = to_sorted_tuples(
        queries.weekly_counts(spark, messy_dir, Period.calendar_year(2022))
    )
    assert (
        expected
        and to_sorted_tuples(read_published(spark, out, "weekly_counts")) == expected
    )


def test_stream_processes_available_data_and_terminates(spark, tmp_path, out):
    write_table(
        tmp_path / "feed" / "1.parquet",
        "bd_attendance",
        [make_post("ann", "2022-03-01")] * 2,
    )
    main(
        [
            "start_roster_upsert",
            "--feed-dir",
            str(tmp_path / "feed"),
            "--output-dir",
            out,
        ]
    )
    assert read_roster(spark, out).first().times_recorded == 2
