"""Partitioning and broadcast decisions based on input file size. None triggers a Spark job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Keys compress to a few bytes per row, so even files of this size can hold half a million of them.
_BROADCAST_FILE_BYTES = 1 << 20
# File sizes holding a few hundred thousand attendances, as report or fact rows and as narrow posts.
TASK_FILE_BYTES = 4 << 20
NARROW_TASK_FILE_BYTES = 1 << 20


def get_input_bytes(df: DataFrame) -> float:
    """Return the size in bytes of the files that ``df`` scans."""
    estimated_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return estimated_bytes / float(
        df.sparkSession.conf.get("spark.sql.sources.fileCompressionFactor")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and a stored table is small enough to broadcast."""
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and get_input_bytes(df) <= _BROADCAST_FILE_BYTES


def prevent_large_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting a stored table unless its files are small.

    Spark's estimate uses the compressed size of the selected columns. For the keys of a wide table,
    that is 1/50 of their in-memory size or less.
    """
    return df if is_broadcastable(df) else df.hint("merge")


def estimate_num_partitions(df: DataFrame, task_bytes: int = TASK_FILE_BYTES) -> int:
    """Return a partition count: one per ``task_bytes`` of input files, and at least one per core.

    AQE only coalesces partitions, and does so by compressed size, so with a fixed partition count
    each task's sorts and hash tables would grow with the data.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relation_sizes = {
        leaf.semanticHash(): int(leaf.stats().sizeInBytes())
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    }
    input_bytes = sum(relation_sizes.values()) / float(
        spark.conf.get("spark.sql.sources.fileCompressionFactor")
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(input_bytes / task_bytes)
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], task_bytes: int = TASK_FILE_BYTES
) -> DataFrame:
    """Co-locate small groups by ``keys``, keeping partition size independent of table size.

    Downstream aggregations and windows whose keys include ``keys`` need no further shuffle.
    """
    return df.repartition(estimate_num_partitions(df, task_bytes), *keys)
