"""Exact top-k inner-product search with vector-approximation files (Weber et al., 1998).

Vectors are stored in pages of bounded size. Each page quantizes every dimension into
equal-frequency cells and records each vector's cells. Scanning these gives lower and upper bounds
on every score. Exact vectors are then read in descending order of score upper bound (the distance
lower bound), until no unread vector can reach the k-th result.

Each task searches one shard of pages (the ``lane`` column) for one block of queries, both of
bounded size, and tracks each query's k-th score across pages. Later pages are therefore mostly
pruned by their bounds, and a shard emits only k results per query. Neither side is collected or
broadcast, and vectors are hash-partitioned by id, so identical vectors do not cause skew.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, transform

from muster.operators.grouping import summarize, top_n_per_group
from muster.shipping import ship_library
from muster.sources.scratch import materialize

# Vector components per page, and score bounds that a task holds in memory at a time.
PAGE_COMPONENTS = 1 << 19
_BOUNDS_PER_STEP = 1 << 20
# Per-task limits: pages of vectors, and array elements for the queries and their results.
PAGES_PER_SHARD = 16
QUERY_BLOCK_ELEMENTS = 1 << 21
# Bounds are widened by this fraction of every component, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with floor(``scale`` * x) for each x in ``embedding``.

    Rows are dropped if the id, the vector or a component is null, if a component is not finite, or
    if the vector's norm is so large that scores could overflow 64 bits.
    """
    scaled = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> {scale} * double(x)) AS vector",
    )
    valid = scaled.filter(
        "aggregate(vector, 0D, (squares, x) -> squares + x * x) < 9e18"
    )
    return valid.withColumn("vector", transform("vector", lambda x: floor(x)))


@dataclass(frozen=True)
class ApproximationFile:
    """A materialized index of ``count`` pages, each a row of ``page`` number and ``content``.

    Vectors of different lengths are compared as if zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored, and the result is
    empty if there are no vectors or no queries.
    """

    pages: DataFrame
    count: int

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, page_components: int = PAGE_COMPONENTS
    ) -> "ApproximationFile":
        """Index every row of ``vec_id`` and integer ``vector``, with ``bits`` per dimension."""
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8")
        pages, n_pages = _build_pages(
            vectors, page_components, lambda exact: _quantize_to_cells(exact, bits)
        )
        return cls(materialize(pages), n_pages)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        lane_pages: int = PAGES_PER_SHARD,
        block_numbers: int = QUERY_BLOCK_ELEMENTS,
    ) -> DataFrame:
        """Find up to ``k`` top-scoring vectors per query, excluding the query's own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
        ``lane_pages`` (pages per shard) and ``block_numbers`` (elements per query block) trade task
        memory against shuffle size, and do not change the result.
        """
        if min(k, lane_pages, block_numbers) < 1:
            raise ValueError("k, lane_pages and block_numbers must be at least 1")
        query_blocks, n_blocks = _build_pages(
            queries, block_numbers, lambda exact: {}, spare=len(_HITS_SCHEMA) * k
        )
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shards = min(
            self.count, math.ceil(max(self.count / lane_pages, n_partitions / n_blocks))
        )
        pages = self.pages.selectExpr(
            f"page % {n_shards} AS lane",
            f"explode(sequence(0L, {n_blocks - 1})) AS block",
            "content",
        )
        query_blocks = query_blocks.selectExpr(
            f"explode(sequence(0L, {n_shards - 1})) AS lane", "page AS block", "content"
        )
        # Rows are small but costly to process, so set the partition count explicitly, not by size.
        keys, n_partitions = ["lane", "block"], min(
            2 * n_shards * n_blocks, n_partitions
        )
        pages, query_blocks = (
            df.repartition(n_partitions, *keys).groupBy(*keys)
            for df in (pages, query_blocks)
        )
        hits = pages.cogroup(query_blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
        top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _build_pages(
    vectors: DataFrame,
    page_components: int,
    build_metadata: Callable[[np.ndarray], dict[str, np.ndarray]],
    spare: int = 0,
) -> tuple[DataFrame, int]:
    """Partition vectors into pages of ``ids``, ``exact`` vectors and ``build_metadata`` arrays.

    Each vector counts towards ``page_components`` with an overhead of ``spare`` extra components.
    """
    ship_library(vectors.sparkSession)
    n_components = vectors.selectExpr(
        f"count(*) * greatest(1, max(size(vector)) + {spare})"
    ).first()[0]
    n_pages = max(1, math.ceil(n_components / page_components))

    def serialize_page(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        lists = rows["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        exact = np.zeros((len(rows), lengths.max()), np.int64)
        exact[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
        min_dtype = np.min_scalar_type(-1 - np.abs(exact).max(initial=0))
        content = io.BytesIO()
        np.savez(
            content, ids=ids, exact=exact.astype(min_dtype), **build_metadata(exact)
        )
        return pa.table({"page": [key[0].as_py()], "content": [content.getvalue()]})

    deduplicated = summarize(vectors, ["vec_id"], vector="min(vector)")
    paged = deduplicated.selectExpr("*", f"pmod(xxhash64(vec_id), {n_pages}) AS page")
    return (
        paged.groupBy("page").applyInArrow(
            serialize_page, "page bigint, content binary"
        ),
        n_pages,
    )


def _deserialize_arrays(content: pa.Scalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(content.as_py())))


def _quantize_to_cells(exact: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Return cell boundaries per dimension (``marks``) and cell indices per vector (``cells``)."""
    ranks = np.linspace(0, len(exact) - 1, 2**bits + 1).round().astype(int)
    edges = np.sort(exact, axis=0)[ranks]
    cells = np.empty(exact.shape, np.uint8)
    for dimension, values in enumerate(exact.T):
        cells[:, dimension] = np.searchsorted(edges[1:-1, dimension], values, "right")
    return {"marks": edges, "cells": cells}


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits in ``shard`` for each query in ``block``. Either may be empty."""
    if not len(block):
        return _HITS_SCHEMA.empty_table()
    queries = _deserialize_arrays(block["content"][0])
    top_hits = np.empty((len(_HITS_SCHEMA), 0), np.int64)
    thresholds = np.full(len(queries["ids"]), -np.inf)
    for content in shard["content"]:
        query_indices, ids, scores = np.hstack(
            [
                top_hits,
                *_search_page(_deserialize_arrays(content), queries, thresholds, k),
            ]
        )
        order = np.lexsort([ids, -scores, query_indices])
        query_indices = query_indices[order]
        ids = ids[order]
        scores = scores[order]
        ranks = (
            np.arange(len(query_indices))
            - query_indices.searchsorted(query_indices)
            + 1
        )
        thresholds[query_indices[ranks == k]] = scores[ranks == k]
        top_hits = np.array([query_indices, ids, scores])[:, ranks <= k]
    return pa.table([queries["ids"][top_hits[0]], *top_hits[1:]], schema=_HITS_SCHEMA)


def _search_page(
    page: dict[str, np.ndarray],
    queries: dict[str, np.ndarray],
    thresholds: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield up to ``k`` hits (query index, id, score) per query that may reach its threshold."""
    n_dims = min(page["exact"].shape[1], queries["exact"].shape[1])
    exact, edges, cells = (
        page[name][:, :n_dims] for name in ("exact", "marks", "cells")
    )
    low, high = (
        np.take_along_axis(side, cells, axis=0) for side in (edges[:-1], edges[1:])
    )
    centres = (high + low) / 2
    radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (abs(high) + abs(low))
    batch_size = max(1, _BOUNDS_PER_STEP // len(exact))
    for start in range(0, len(queries["ids"]), batch_size):
        batch = queries["exact"][start : start + batch_size, :n_dims].astype(np.int64)
        approximations = zip(batch, batch @ centres.T, abs(batch) @ radii.T)
        for query_index, (query, estimate, error) in enumerate(approximations, start):
            upper_bounds = estimate + error
            rows = np.flatnonzero(upper_bounds >= thresholds[query_index])
            rows = rows[page["ids"][rows] != queries["ids"][query_index]]
            if len(rows):
                rows = _prune_candidates(
                    rows, estimate[rows] - error[rows], upper_bounds[rows], k
                )
                rows, scores = read_until_certain(
                    exact, query, rows, upper_bounds[rows], k
                )
                yield np.array(
                    [np.full(len(rows), query_index), page["ids"][rows], scores]
                )


def _prune_candidates(
    rows: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``rows`` that could still be in the top ``k``, by descending upper bound."""
    if len(rows) > k:
        is_candidate = upper_bounds >= np.partition(lower_bounds, -k)[-k]
        rows = rows[is_candidate]
        upper_bounds = upper_bounds[is_candidate]
    return rows[np.argsort(-upper_bounds)]


def read_until_certain(
    exact: np.ndarray,
    query: np.ndarray,
    rows: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of ``rows`` and their exact scores, given descending ``upper_bounds``.

    Each batch doubles the number of rows read, so even many ties take few iterations.
    """
    top_rows = rows[:0]
    scores = np.empty(0, np.int64)
    n_read = 0
    while n_read < len(rows) and (n_read < k or upper_bounds[n_read] >= scores[-1]):
        batch = rows[n_read : max(k, 2 * n_read)]
        top_rows = np.append(top_rows, batch)
        scores = np.append(scores, exact[batch] @ query)
        order = np.lexsort([top_rows, -scores])[:k]
        top_rows = top_rows[order]
        scores = scores[order]
        n_read = n_read + len(batch)
    return top_rows, scores
