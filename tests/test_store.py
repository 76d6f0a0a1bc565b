"""Tests for stored tables, CSV exports and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from muster.sources import files
from muster.sources.csv_files import export_csv, read_export
from muster.sources.scratch import materialize, get_checkpoint_dir, temporary_folder
from muster.sources.store import StoredTable, publish, read_published
from tests.support import to_sorted_tuples

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, out):
    return StoredTable(spark, out, SCHEMA, ["id"])


@pytest.fixture
def rows(spark):
    return lambda start, end, value: spark.range(start, end).selectExpr(
        "id", f"'{value}' AS value"
    )


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().columns == ["id", "value"]
    assert table.read().isEmpty()


def test_merges_insert_update_and_delete_in_order(table, rows):
    table.replace(rows(0, 4, "a"))
    table.merge(rows(3, 6, "b"), deletes=rows(0, 2, ""))
    table.merge(rows(0, 1, "c"), deletes=rows(5, 9, ""))
    table.insert(rows(4, 6, "d"))
    assert to_sorted_tuples(table.read()) == [
        (0, "c"),
        (2, "a"),
        (3, "b"),
        (4, "b"),
        (5, "d"),
    ]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(0, 1, "a"))
    snapshot_df = table.read()
    table.replace(rows(0, 1, "b"))
    assert (to_sorted_tuples(snapshot_df), to_sorted_tuples(table.read())) == (
        [(0, "a")],
        [(0, "b")],
    )


def test_failed_write_leaves_table_readable(spark, table, rows):
    table.replace(rows(0, 1, "a"))
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('stop'), 'x') AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df, label="first")
    assert to_sorted_tuples(table.read()) == [(0, "a")]
    table.merge(rows(1, 2, "b"), label="first")
    assert to_sorted_tuples(table.read()) == [(0, "a"), (1, "b")]


def test_labelled_write_is_idempotent(table, rows):
    table.merge(rows(0, 1, "a"), label="batch-1")
    table.merge(rows(0, 2, "b"), label="batch-1")
    assert to_sorted_tuples(table.read()) == [(0, "a")]


def test_change_sets_are_compacted_into_full_snapshot(monkeypatch, table, rows):
    monkeypatch.setattr("muster.sources.store._MAX_CHANGE_SETS", 3)
    for batch_id in range(3):
        table.merge(rows(batch_id, batch_id + 2, batch_id), label=f"batch-{batch_id}")
    assert to_sorted_tuples(table.read()) == [(0, "0"), (1, "1"), (2, "2"), (3, "2")]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "00000004-full"
    }
    assert table.last_label() == "batch-2"
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "00000001-changes-batch-0",
        "00000002-changes-batch-1",
    ]


def test_small_merges_into_large_table_keep_active_versions_bounded(
    monkeypatch, spark, table, rows
):
    monkeypatch.setattr("muster.sources.store._MAX_CHANGE_SETS", 4)
    table.replace(
        spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS value")
    )
    expected = dict(to_sorted_tuples(table.read()))
    for i in range(30):
        upsert_id = i % 7
        delete_id = 7 + i % 5 if i % 2 else (i + 3) % 7
        table.merge(
            rows(upsert_id, upsert_id + 1, i),
            deletes=rows(delete_id, delete_id + 1, ""),
        )
        expected[upsert_id] = str(i)
        expected.pop(delete_id, None)
        active_versions = {Path(file).parent.name for file in table.read().inputFiles()}
        assert len(active_versions) <= 4 and "00000001-full" in active_versions
    assert dict(to_sorted_tuples(table.read())) == expected
    superseded_versions = {Path(version_dir).name for version_dir in table.superseded()}
    assert (
        superseded_versions
        == set(files.list_names(spark, table.location)) - active_versions
    )


def test_merge_existence_checks_do_not_grow_with_table_history(
    monkeypatch, spark, table, rows
):
    table.replace(rows(0, 9, "a"))
    for version in range(2, 1000):
        Path(table.location, f"{version:08d}-changes").mkdir()
    compacted_df = rows(0, 1, "b").selectExpr("*", "false AS _deleted")
    compacted_df.write.parquet(files.join(table.location, "00001000-since00000002"))
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    table.merge(rows(1, 2, "c"), label="batch-1")
    assert len(exists_calls) <= 3
    assert to_sorted_tuples(table.read())[:3] == [(0, "b"), (1, "c"), (2, "a")]


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = ["a, b", "c]", "d e%20", "é"]
    for name in names:
        (tmp_path / "in, here" / name).mkdir(parents=True)
    assert files.list_names(spark, f"{tmp_path}/in, here/") == names
    assert files.list_names(spark, f"file://{tmp_path}/in, here/c]") == []


def test_read_published_returns_latest_result_by_name(spark, out, rows):
    publish(rows(0, 1, "old"), out, "result")
    publish(rows(0, 1, "new"), out, "result")
    assert to_sorted_tuples(read_published(spark, out, "result")) == [(0, "new")]
    with pytest.raises(FileNotFoundError):
        read_published(spark, out, "other")


def test_csv_round_trip_preserves_strings(spark, out):
    # Generate strings from characters that commonly break CSV parsers.
    tokens = [*'"\\,#\r\n\t\0 ', "\r\n", "\\N", "null", "\ufeff", "\u2028", "💪", "a"]
    rng = random.Random(5)
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=5)) for _ in range(2000)),
    ]
    source_df = spark.createDataFrame(
        [(text, i, text) for i, text in enumerate(texts)], "a string, n int, b string"
    )
    export_dir = export_csv(source_df, out, "texts")
    assert to_sorted_tuples(
        read_export(spark, export_dir, source_df.schema)
    ) == to_sorted_tuples(source_df)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    with temporary_folder(spark) as temp_dir:
        materialized_df = materialize(spark.range(3), temp_dir)
        assert materialized_df.count() == 3
        assert all(checkpoint_dir in file for file in materialized_df.inputFiles())
    assert not files.exists(spark, temp_dir)
    assert files.exists(spark, checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
