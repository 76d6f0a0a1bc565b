"""Skew-tolerant joins and a join with cardinality validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    expr,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from muster.operators.partitioning import (
    TASK_FILE_BYTES,
    estimate_num_partitions,
    is_broadcastable,
)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` so that Spark can split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A table just aggregated by the
    join key, the usual case here, breaks the first condition, leaving the hot key in one task.
    Adding the key's hash to the join keys restores both conditions and lets the sort-merge join
    compare a number first. No broadcast is forced; Spark chooses one if ``lookup_df`` looks small.
    """
    _check_key_types(df, lookup_df, on)
    key_hash = xxhash64(*on)
    hashed_lookup = lookup_df.withColumn("_route", key_hash)
    return (
        df.withColumn("_route", key_hash)
        .join(hashed_lookup, ["_route", *on], how)
        .drop("_route")
    )


def _check_key_types(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> None:
    for key in on:
        if (
            df.schema[key].dataType.simpleString()
            != lookup_df.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"{key} must have one type on both sides, or its hashes would differ."
            )


def clustered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    cluster_by: Sequence[Column | str],
    how: str = "left",
    task_bytes: int = TASK_FILE_BYTES,
) -> DataFrame:
    """Join a large ``df`` to a smaller ``lookup_df`` without sorting, keeping rows clustered.

    Both sides are partitioned by ``cluster_by``, which must be determined by the join keys ``on``.
    Similar adjacent rows stay together and compress well in the shuffle. Each task hashes its
    partition of ``lookup_df`` and streams ``df``, so a hot key in ``df`` costs time but no memory.
    ``how`` is "left", "inner" or "anti".
    """
    if how == "anti":
        # Spark would push an anti join below the repartition and shuffle the rows twice.
        keys = lookup_df.selectExpr(*on, "true AS _found")
        joined = clustered_join(df, keys, on, cluster_by, "left", task_bytes)
        return joined.filter("_found IS NULL").drop("_found")
    _check_key_types(df, lookup_df, on)
    num_partitions = max(
        estimate_num_partitions(df, task_bytes), estimate_num_partitions(lookup_df)
    )
    partition_id = pmod(xxhash64(*cluster_by), lit(num_partitions)).cast("int")

    def repartition(side: DataFrame) -> DataFrame:
        return side.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )

    return (
        repartition(df)
        .join(repartition(lookup_df).hint("shuffle_hash"), ["_task", *on], how)
        .drop("_task")
    )


def is_hot_key(df: DataFrame, key: str, num_partitions: int) -> Column:
    """Return a predicate for keys that are null or have over half an average partition's rows.

    Triggers a Spark job that collects fewer than ``2 * num_partitions`` values to the driver.
    """
    key_counts = df.groupBy(key).count()
    hot_keys = key_counts.filter(
        2 * num_partitions * col("count") > key_counts.agg(F.sum("count")).scalar()
    )
    return col(key).isNull() | col(key).isin([row[key] for row in hot_keys.collect()])


def scoped_join(
    df: DataFrame, lookup_df: DataFrame, scope: str, key: str, how: str = "left"
) -> DataFrame:
    """Apply `clustered_join` on ``scope`` and ``key``. Only large scopes are partitioned by key."""
    is_hot_scope = is_hot_key(lookup_df, scope, estimate_num_partitions(df))
    return clustered_join(
        df, lookup_df, [scope, key], [scope, when(is_hot_scope, col(key))], how
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: str,
    num_salts: int = 16,
) -> DataFrame:
    """Join on salted keys, replacing `skew_join` in stateful streams, which run without AQE.

    A small stored ``lookup_df`` is left for Spark to broadcast. Otherwise, each key is split into
    ``num_salts`` buckets by the ``salt_by`` column, and ``lookup_df`` is replicated for each salt.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    salted = df.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({salt_by}), {num_salts}))")
    )
    replicated = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_one_to_one(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join two tables by key, failing at execution unless each key occurs exactly once per side."""

    def pack_values(side: DataFrame, struct_name: str) -> DataFrame:
        value_cols = [column for column in side.columns if column not in on]
        return side.select(*on, struct(*value_cols).alias(struct_name))

    error_message = concat(lit("Rows do not pair one to one at "), to_json(struct(*on)))
    return (
        pack_values(left, "_left")
        .unionByName(pack_values(right, "_right"), allowMissingColumns=True)
        .groupBy(*on)
        .agg(
            expr("count(_left) = 1 AND count(_right) = 1 AS _paired"),
            expr("any_value(_left, true) AS _left"),
            expr("any_value(_right, true) AS _right"),
        )
        .filter(assert_true("_paired", error_message).isNull())
        .select(*on, "_left.*", "_right.*")
    )
