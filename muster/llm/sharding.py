"""Sharding by fixed virtual slots.

Records are hashed into thousands of slots, and a small versioned map assigns each slot to a shard.
Rebalancing or changing the number of shards updates that map; no record is rehashed, and only the
reassigned slots have to be copied.

Records need ``doc_id`` and the ``size`` and ``content`` columns added by `with_size_and_hash`.
Identical texts share a slot and therefore a shard, unless they form a hot key, which is salted
with ``doc_id``.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from muster.llm.corpus import unique_column_name
from muster.operators.grouping import summarize
from muster.sources.store import StoredTable

NUM_SLOTS = 4096
_SLOT_MAP_SCHEMA = "version int, shards int, owners array<int>, spread array<bigint>"


@dataclass(frozen=True)
class SlotMap:
    """Maps each slot to shard ``owners[slot]``. ``spread`` lists content hashes salted by id."""

    version: int
    shards: int
    owners: list[int]
    spread: list[int]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots reassigned since ``previous``, whose records have to be copied."""
        return np.flatnonzero(np.not_equal(self.owners, previous.owners)).tolist()


def with_size_and_hash(documents: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1) and ``content`` (text hash), treating null as empty."""
    text = coalesce("text", lit(""))
    return documents.withColumns(
        {"size": octet_length(text).cast("bigint") + 1, "content": xxhash64(text)}
    )


def read_slot_map(spark: SparkSession, location: str) -> SlotMap | None:
    """Read the latest complete version of the map at ``location``, or None if there is none."""
    row = StoredTable(spark, location, _SLOT_MAP_SCHEMA).read().first()
    return SlotMap(**row.asDict()) if row else None


def balance_shards(
    records: DataFrame,
    num_shards: int,
    location: str,
    slots: int = NUM_SLOTS,
    tolerance: float = 0.002,
) -> SlotMap:
    """Create or update the map at ``location`` to balance bytes across ``num_shards`` shards.

    Slots are moved until no two shards differ by more than ``tolerance`` times the mean, or no move
    helps. A changed map is stored as a new version alongside the old ones. ``slots`` applies only
    to the first version, and once a content hash is salted it stays salted.
    """
    spark = records.sparkSession
    previous = read_slot_map(spark, location) or SlotMap(0, 0, [-1] * slots, [])
    slots = len(previous.owners)
    if not 1 <= num_shards <= slots:
        raise ValueError(f"shards must be from 1 to the {slots} slots of the map")
    hot_keys = sorted({*previous.spread, *_find_hot_keys(records, num_shards)})
    slot_sizes = _aggregate_by_slot(
        records, _assign_slot(slots, hot_keys), slots, F.sum("size")
    )
    owners = _rebalance_slots(
        np.array(previous.owners), slot_sizes, num_shards, tolerance
    ).tolist()
    if (num_shards, owners, hot_keys) == (
        previous.shards,
        previous.owners,
        previous.spread,
    ):
        return previous
    updated = SlotMap(previous.version + 1, num_shards, owners, hot_keys)
    map_df = spark.createDataFrame(
        pa.Table.from_pylist([asdict(updated)]), _SLOT_MAP_SCHEMA
    )
    StoredTable(spark, location, _SLOT_MAP_SCHEMA).replace(map_df)
    return updated


def place(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the zero-based index within the shard.

    Positions are assigned slot by slot. Skewed slots are split into buckets of about the mean slot
    row count, so no task sorts more than that. Each bucket is ordered by ``doc_id``, nulls first,
    and duplicate rows get distinct positions. Other columns pass through unless an output column
    has the same name. Empty input produces empty output.
    """
    slots = len(slot_map.owners)
    slot = col("virtual_slot")
    records = records.withColumn("virtual_slot", _assign_slot(slots, slot_map.spread))
    records = records.withColumn("shard", _array_literal(slot_map.owners)[slot])
    row_counts = _aggregate_by_slot(records, slot, slots, count("*"))
    num_buckets = _array_literal(
        (row_counts // (row_counts.sum() // slots + 1) + 1).tolist()
    )[slot]

    bucket_col = unique_column_name(records, "_lane")
    offset_col = unique_column_name(records, "_before")
    salt = pmod(F.hash("doc_id"), num_buckets)
    records = records.withColumn(bucket_col, slot.cast("bigint") * slots + salt)
    running_total = F.sum("rows").over(Window.partitionBy("shard").orderBy(bucket_col))
    offsets = summarize(records, ["shard", bucket_col], rows="count(*)")
    offsets = offsets.select(
        bucket_col, (running_total - col("rows")).alias(offset_col)
    )
    row_num = row_number().over(
        Window.partitionBy(bucket_col).orderBy("doc_id", "content")
    )
    # Safe to broadcast: there are at most twice as many buckets as slots.
    joined = records.join(broadcast(offsets), bucket_col)
    return joined.withColumn("position", col(offset_col) + row_num - 1).drop(
        bucket_col, offset_col
    )


def write_shards(records: DataFrame, output_dir: str) -> None:
    """Write the output of `place` to a new directory as ``shard=<n>/virtual_slot=<m>`` Parquet.

    Reassigning a slot then moves one partition directory, though its positions reflect the old map.
    """
    sorted_records = records.sortWithinPartitions("shard", "virtual_slot", "position")
    sorted_records.write.partitionBy("shard", "virtual_slot").parquet(output_dir)


def _assign_slot(slots: int, hot_keys: list[int]) -> Column:
    salt = when(col("content").isin(hot_keys), col("doc_id").cast("bigint"))
    return pmod(xxhash64("content", salt), lit(slots)).cast("int")


def _array_literal(values: list[int]) -> Column:
    """Build an array literal with a single call instead of one per element."""
    return from_json(lit(json.dumps(values)), "array<int>")


def _find_hot_keys(records: DataFrame, num_shards: int) -> list[int]:
    """Find duplicate content hashes with over half a shard's bytes or rows (at most 4 per shard)."""
    total_size, total_rows = records.agg(F.sum("size"), count("*")).first()
    groups = summarize(records, ["content"], size="sum(size)", rows="count(*)")
    is_hot = f"size > {(total_size or 0) // (2 * num_shards)} OR rows > {total_rows // (2 * num_shards)}"
    return [row.content for row in groups.filter("rows > 1").filter(is_hot).collect()]


def _aggregate_by_slot(
    records: DataFrame, slot: Column, slots: int, agg_expr: Column
) -> np.ndarray:
    totals = summarize(records, [slot.alias("slot")], total=agg_expr).toArrow()
    result = np.zeros(slots, np.int64)
    result[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    return result


def _rebalance_slots(
    owners: np.ndarray, slot_sizes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Assign unowned slots, largest first, then greedily move slots from large to small shards."""
    is_assigned = (owners >= 0) & (owners < num_shards)
    shard_sizes = np.bincount(
        owners[is_assigned], slot_sizes[is_assigned], num_shards
    ).astype(float)
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_sizes[slot]
    ):
        # Assign empty slots round-robin so that future records do not all land on one shard.
        owners[slot] = shard_sizes.argmin() if slot_sizes[slot] else slot % num_shards
        shard_sizes[owners[slot]] += slot_sizes[slot]
    while np.ptp(shard_sizes) > tolerance * shard_sizes.mean():
        target_shard = shard_sizes.argmin()
        # How much moving each slot to the smallest shard lowers the sum of squared shard sizes.
        gains = slot_sizes * (
            shard_sizes[owners] - shard_sizes[target_shard] - slot_sizes
        )
        if gains.max() <= 0:
            break
        in_source_shard = shard_sizes[owners] == shard_sizes[owners[gains > 0]].max()
        slot = np.where(in_source_shard, gains, 0).argmax()
        shard_sizes[owners[slot]] -= slot_sizes[slot]
        shard_sizes[target_shard] += slot_sizes[slot]
        owners[slot] = target_shard
    return owners
