"""Tests that query plans scale to large and skewed datasets."""

import re
from datetime import datetime

import pytest

from muster import queries
from muster.operators.grouping import top_n_per_group
from muster.operators.joins import skew_join, salted_join
from muster.plans.awards.profiles import build_yearly_profile
from muster.plans.fact.stored import StoredFact
from muster.session import overriding
from muster.sources.scratch import materialize
from muster.sources.store import StoredTable
from tests.support import get_final_plan, get_initial_plan, recording_plans

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|Broadcast|BatchEvalPython|windowspecdefinition\((specified|[^,]* (A|DE)SC )"
)


def find_file_scans(plan, table_name):
    return [
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    ]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    limits = {
        "spark.sql.maxMetadataStringLength": 5000,
        "spark.sql.debug.maxToStringFields": 500,
    }
    with overriding(spark, limits):
        yield


@pytest.mark.parametrize("name", queries.__all__)
def test_query_handles_empty_tables_and_has_scalable_plans(spark, empty_dir, name):
    """No write or result plan contains a cross join, a forced broadcast or a global window."""
    with recording_plans() as plans, overriding(spark, NO_BROADCAST):
        result_df = getattr(queries, name)(spark, empty_dir)
        plans.append(get_initial_plan(result_df))
        assert len(result_df.collect()) == (6 if name == "join_key_checks" else 0)
    for plan in plans:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(9) a, range(9) b",
        "SELECT /*+ BROADCAST(b) */ * FROM range(9) a JOIN range(9) b USING (id)",
        "SELECT row_number() OVER (ORDER BY id) FROM range(9)",
        "SELECT sum(id) OVER () FROM range(9)",
    ],
)
def test_unscalable_plans_are_detected(spark, statement):
    with overriding(spark, NO_BROADCAST):
        assert UNSCALABLE_PLAN_PATTERN.search(get_initial_plan(spark.sql(statement)))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, how):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    counts_df = skewed_df.groupBy("key").count().filter("count > 1")
    with overriding(spark, NO_BROADCAST | small_partition_conf):
        joined_df = skew_join(skewed_df, counts_df, ["key"], how).selectExpr(
            "key", "hash(*) AS digest"
        )
        union_df = joined_df.union(spark.range(1).selectExpr("id", "0"))
        assert "skew=true" in get_final_plan(union_df.groupBy("key").sum("digest"))


@pytest.mark.parametrize(("changed", "broadcast"), [(100, True), (100_000, False)])
def test_stored_tables_are_broadcast_only_when_small(spark, out, changed, broadcast):
    table = StoredTable(spark, out, "id bigint, text string", ["id"])
    base_df = spark.range(200_000).selectExpr("id", "sha2(string(id), 256) AS text")
    changes_df = materialize(base_df.filter(f"id < {changed}"))
    table.replace(base_df)
    table.merge(changes_df)
    with overriding(spark, {"spark.sql.sources.fileCompressionFactor": 1}):
        assert ("Broadcast" in get_initial_plan(table.read())) == broadcast
        join_plan = get_initial_plan(
            salted_join(spark.range(10**9), changes_df, ["id"], "inner", "id")
        )
        assert ("Broadcast" in join_plan, "_salt" in join_plan) == (
            broadcast,
            not broadcast,
        )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", "id % 2 AS key")
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_initial_plan(top_n_per_group(df, ["key"], ["id"], 3)),
    )


def test_reports_are_parsed_without_shuffle(spark, sample_dir):
    assert "Exchange" not in get_initial_plan(queries.parse_reports(spark, sample_dir))


def test_year_filter_is_pushed_down_to_source_scans(spark, sample_dir):
    plan = get_initial_plan(queries.member_year_profile(spark, sample_dir))
    large_table_scans = find_file_scans(plan, "backblasts") + find_file_scans(
        plan, "bd_attendance"
    )
    assert len(large_table_scans) == 3
    assert all(
        "GreaterThanOrEqual(bd_date,2022-01-01)" in scan for scan in large_table_scans
    )
    assert sum("backblast:string" in scan for scan in large_table_scans) == 1


def test_each_label_is_extracted_once_and_only_if_needed(spark, sample_dir):
    plan = get_initial_plan(queries.member_week_profile(spark, sample_dir))
    assert plan.count("regexp_extract(") == 2 and "achievement" not in plan


def test_stored_fact_scan_prunes_partitions_and_columns(spark, messy_dir, out):
    queries.attendance_fact(spark, messy_dir, out)
    profiles_df = build_yearly_profile(StoredFact(spark, out).attendance(), 2022)
    (scan,) = find_file_scans(get_initial_plan(profiles_df), "attendance_fact")
    assert re.search(r"PartitionFilters: \[[^]]*year_num#\d+ = 2022", scan)
    assert "report_text" not in scan


@pytest.mark.parametrize(
    ("name", "text_scans", "labels"),
    [("attendance_fact", 2, 4), ("lapsed_members", 1, 2)],
)
def test_reports_are_parsed_once(spark, messy_dir, name, text_scans, labels):
    with recording_plans() as plans, overriding(spark, NO_BROADCAST):
        plans.append(get_initial_plan(getattr(queries, name)(spark, messy_dir)))
    plan_text = "\n".join(plans)
    assert (
        sum(
            "backblast:string" in scan
            for scan in find_file_scans(plan_text, "backblasts")
        )
        == text_scans
    )
    assert plan_text.count("regexp_extract(") == labels


def test_incremental_refresh_prunes_month_partitions(spark, messy_dir, out):
    queries.fact_incremental_refresh(
        spark, messy_dir, out, cutoffs=[datetime(2022, 12, 20)]
    )
    with recording_plans() as plans:
        queries.fact_incremental_refresh(
            spark, messy_dir, out, cutoffs=[datetime(2022, 12, 21)]
        )
    fact_scans = [
        scan for plan in plans for scan in find_file_scans(plan, "attendance_fact/rows")
    ]
    assert len(fact_scans) == 2
    assert all(
        re.search(r"PartitionFilters: \[[^]]*month_num", scan) for scan in fact_scans
    )
    assert not any("report_text" in scan for scan in fact_scans)


def test_region_filter_is_pushed_down(spark, sample_dir):
    region_counts_df = queries.weekly_counts(spark, sample_dir, region="club_metro")
    assert "EqualTo(region,club_metro)" in get_initial_plan(region_counts_df)
    assert set(region_counts_df.collect()) == {
        row
        for row in queries.weekly_counts(spark, sample_dir).collect()
        if row[0] == "club_metro"
    }
