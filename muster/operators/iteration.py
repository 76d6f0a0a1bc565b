"""Iterative transformations with a bounded query plan size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from muster.sources.scratch import materialize

# Planning time grows superlinearly with plan size, so limit the number of steps per query.
_STEPS_PER_QUERY = 4


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, truncating lineage periodically. It should read its input once."""
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_QUERY == 0:
            state = materialize(state)
        state = step(state)
    return state
