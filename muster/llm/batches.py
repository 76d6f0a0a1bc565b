"""Apply NumPy and Arrow functions to a text column in slices of bounded byte size."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from muster.llm.corpus import sanitized_text
from muster.shipping import ship_library

# Intermediate arrays use tens of times as much memory as the slice of texts itself.
_SLICE_BYTES = 2 << 20


def slice_by_size(texts: pa.Array) -> list[slice]:
    """Split ``texts`` into consecutive slices that exceed the size limit by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES)) + 1
    )
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def map_texts(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    returns: str,
    *others: Column
) -> Column:
    """Apply ``function`` as an Arrow UDF to arrays of non-null texts and of the ``others`` columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(columns[0])
        return pa.concat_arrays(
            [function(*(column[chunk] for column in columns)) for chunk in slices]
        )

    ship_library(spark)
    # The function is deterministic, but marking it nondeterministic stops Spark from inlining it
    # into filters on its result and evaluating it twice.
    return arrow_udf(apply_in_slices, returns).asNondeterministic()(
        sanitized_text(), *others
    )
