"""Tests for shard balance, row positions and data movement during a rebalance."""

import random
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import pytest

from muster.llm import queries
from muster.llm.corpus import DOCUMENTS
from muster.llm.sharding import (
    balance_shards,
    place,
    read_slot_map,
    with_size_and_hash,
    write_shards,
)
from muster.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import to_sorted_tuples


def assert_balanced_and_contiguous(
    sharded_df, num_shards, position_col="position", slack=0.02
):
    sizes = defaultdict(int)
    positions = defaultdict(list)
    for shard, position, size in to_sorted_tuples(
        sharded_df.select("shard", position_col, "size")
    ):
        sizes[shard] += size
        positions[shard].append(position)
    assert sorted(sizes) == list(range(num_shards))
    assert all(values == list(range(len(values))) for values in positions.values())
    assert max(sizes.values()) <= (1 + slack) * min(sizes.values())


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed records: a third share one text, and a few hundred texts appear twice."""
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 80)) for _ in range(3700)]
    texts += [*EDGE_CASE_TEXTS, *texts[:300], *[generate_text(rng, 40)] * 2000]
    ids = [None, 1, 1, *range(3, len(texts))]
    documents_df = materialize(documents(spark, texts, ids))
    return with_size_and_hash(
        with_colliding_columns(documents_df, "size", "shard", "position")
    )


def test_shards_are_balanced_despite_duplicate_skew(spark, records, out, tmp_path):
    slot_map = balance_shards(records, 8, out)
    sharded_df = place(records, slot_map)
    assert_balanced_and_contiguous(sharded_df, 8)
    assert_colliding_columns_preserved(sharded_df)
    shard_counts_df = (
        sharded_df.select("content", "shard").distinct().groupBy("content").count()
    )
    assert to_sorted_tuples(shard_counts_df.filter("count > 1")) == [
        (*slot_map.spread, 8)
    ]


def test_rebalance_is_incremental_and_retains_slot_map_versions(spark, records, out):
    initial_map = balance_shards(records, 8, out)
    assert balance_shards(records, 8, out) == initial_map == read_slot_map(spark, out)

    expanded_map = balance_shards(records, 9, out)
    assert expanded_map.version == 2
    assert_balanced_and_contiguous(place(records, expanded_map), 9)
    moved_slots = set(expanded_map.moved_since(initial_map))
    sizes = to_sorted_tuples(place(records, initial_map).select("virtual_slot", "size"))
    assert (
        sum(size for slot, size in sizes if slot in moved_slots)
        < sum(size for _, size in sizes) / 8
    )

    assert_balanced_and_contiguous(place(records, balance_shards(records, 3, out)), 3)
    assert len(list(Path(out).iterdir())) == 3


def test_written_shards_contain_all_records(spark, records, out, tmp_path):
    sharded_df = place(
        records, balance_shards(records, 2, str(tmp_path / "map"), slots=16)
    )
    write_shards(sharded_df, out)
    assert to_sorted_tuples(
        spark.read.parquet(out).select(sharded_df.columns)
    ) == to_sorted_tuples(sharded_df)


def test_empty_input_produces_valid_slot_map(spark, records, out):
    slot_map = balance_shards(records.limit(0), 4, out)
    assert place(records.limit(0), slot_map).isEmpty()
    assert set(slot_map.owners) == {0, 1, 2, 3}
    with pytest.raises(ValueError, match="shards must be"):
        balance_shards(records, 5000, out)


def test_balanced_shards_on_sample_data(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    assert_balanced_and_contiguous(sharded_df, 8, "slot", slack=0.002)
    documents = to_sorted_tuples(
        DOCUMENTS.read(spark, sample_dir).select("doc_id", "text")
    )
    assert to_sorted_tuples(sharded_df.select("doc_id", "size", "text_crc32")) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in documents
    ]
