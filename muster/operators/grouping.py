"""Per-group aggregates, ranks and medians that never shuffle a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, expr, isnotnull

from muster.operators.joins import skew_join


def summarize(
    rows: DataFrame, group_by: Sequence[Column | str], /, **aggs: Column | str
) -> DataFrame:
    """Apply ``groupBy(...).agg(...)``, aliasing each SQL string or Column to its keyword."""
    columns = [
        expr(f"{agg} AS `{name}`") if isinstance(agg, str) else agg.alias(name)
        for name, agg in aggs.items()
    ]
    return rows.groupBy(*group_by).agg(*columns)


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    places: int,
) -> DataFrame:
    """Return the first ``places`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in every input partition, so a skewed group is reduced before the
    shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= places)


def with_rank(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``rank_col``, the rank of ``value_col`` within each group, with gaps after ties.

    Only the group's distinct values are sorted, so this suits dates and scores. ``rows`` is read
    twice.
    """
    order_by = desc(value_col) if descending else asc(value_col)
    cumulative_count = F.sum("_ties").over(
        Window.partitionBy(*group_by).orderBy(order_by)
    )
    ranks = summarize(rows, [*group_by, value_col], _ties="count(*)").select(
        *group_by, value_col, (cumulative_count - col("_ties") + 1).alias(rank_col)
    )
    return skew_join(rows, ranks, [*group_by, value_col])


def compute_medians(
    rows: DataFrame, group_by: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return the exact ``median`` and count ``n`` of non-null ``value_col`` values per group.

    Each row represents ``weight`` observations. The median is derived from a cumulative
    histogram, so only the group's distinct values are sorted.
    """
    histogram = summarize(
        rows.filter(isnotnull(value_col)),
        [*group_by, value_col],
        times=f"sum({weight})",
    )
    window = Window.partitionBy(*group_by)
    median_rows = histogram.select(
        "*",
        F.sum("times").over(window.orderBy(value_col)).alias("so_far"),
        F.sum("times").over(window).alias("n"),
    ).filter("2 * so_far >= n AND 2 * (so_far - times) <= n")
    return summarize(median_rows, group_by, median=avg(value_col), n="max(n)")
