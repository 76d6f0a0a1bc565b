"""Tests that jobs minimize large-table shuffles and scale partition counts with data size."""

import re

from muster import queries
from muster.plans.engagement.attention import flag_lapsed_and_idle_members
from muster.session import overriding
from muster.settings import RUN_DATE
from tests.support import get_initial_plan, recording_plans, to_sorted_tuples

_FEW_TASKS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 2,
}


def get_shuffle_keys(spark, query, data_dir):
    """Return the keys of each shuffle that uses the session's fixed partition count."""
    with recording_plans() as plans, overriding(spark, _FEW_TASKS):
        plans.append(get_initial_plan(query(spark, data_dir)))
    shuffle_pattern = (
        r"Exchange hashpartitioning\((.*)\), (?:ENSURE_REQUIREMENTS|REPARTITION_BY_COL)"
    )
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(shuffle_pattern, "\n".join(plans))
    ]


def assert_no_shuffle_by(spark, query, data_dir, *keys):
    shuffle_keys = get_shuffle_keys(spark, query, data_dir)
    assert shuffle_keys and not [
        key_set for key_set in shuffle_keys if key_set >= set(keys)
    ]


def test_fact_joins_avoid_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(
        spark, queries.attendance_fact, empty_dir, "_route", "member_id"
    )


def test_awards_run_aggregates_periods_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.awards_run, empty_dir, "span")


def test_lapsed_and_idle_flags_materialize_one_row_for_long_history(spark):
    fact_df = spark.range(200).selectExpr(
        "'club_a' AS region",
        "'ann' AS member_id",
        "'Ann' AS member",
        "'ao-hill' AS home_site",
        "date_sub(DATE '2022-12-26', int(7 * id)) AS bd_date",
        "id = 150 AS lead_flag",
    )
    members_df = flag_lapsed_and_idle_members(fact_df, RUN_DATE)
    assert to_sorted_tuples(
        members_df.select("recent_posts", "days_since_lead", "is_idle")
    ) == [(2, 1056, True)]
    assert spark.read.parquet(*members_df.inputFiles()).count() == 1


def test_lapse_model_builds_examples_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.lapse_risk_model, empty_dir, "step")


def test_earned_dates_are_computed_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.achievement_earned_dates, empty_dir, "counter")


def test_backfill_aggregates_periods_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.award_ledger_backfill, empty_dir, "span")


def test_award_progress_is_computed_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.award_progress, empty_dir, "counter")


def test_post_counts_sort_texts_without_fixed_partition_count(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.cross_region_post_counts, empty_dir, "lane")


def test_weekly_summary_sorts_texts_without_fixed_partition_count(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.region_weekly_summary, empty_dir, "lane")


def test_corrections_merge_sorts_texts_without_fixed_partition_count(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.fact_corrections_merge, empty_dir, "lane")


def test_year_profile_aggregates_periods_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.member_year_profile, empty_dir, "span")


def test_achievements_wide_aggregates_periods_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.achievements_wide, empty_dir, "span")


def test_standings_aggregate_periods_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.yearly_points_standings, empty_dir, "span")


def test_site_month_scorecard_aggregates_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(
        spark, queries.site_month_scorecard, empty_dir, "month_start", "member_id"
    )


def test_leaderboard_aggregates_periods_without_extra_shuffle(spark, empty_dir):
    assert_no_shuffle_by(spark, queries.region_leaderboard, empty_dir, "span")
