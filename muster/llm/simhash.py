"""Near-duplicate detection using SimHash (Charikar, 2002) and exact tiled comparison.

Distinct fingerprints are grouped into tiles by popcount. The popcounts of two fingerprints differ
by at most their Hamming distance, so tile pairs whose popcounts differ by more than the radius are
pruned. The remaining pairs are compared exhaustively with XOR and popcount.

Fingerprints are deduplicated before the comparison, and each tile pair emits a spanning forest
rather than all its edges, so neither exact nor near duplicates produce a row per pair.

The number of tile pairs grows quadratically, so tiles are paired only within buckets of bounded
size. If the fingerprints do not fit in one bucket, they are distributed across several such that
every matching pair still shares at least one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr
from xxhash import xxh64_intdigest

from muster.llm.batches import map_texts
from muster.llm.words import NOT_SPACE, find_words, sizes_to_offsets, to_buffers
from muster.operators.graphs import connected_components
from muster.operators.grouping import summarize, top_n_per_group
from muster.operators.joins import skew_join
from muster.sources.scratch import materialize

_SEED = 42
# Pairs compared per step, sized to fit in the CPU cache.
_PAIRS_PER_STEP = 1 << 17
_MAX_SHARED_BLOCKS = 3
# Ranks texts that share an id by length, breaking ties by hash.
_PRECEDENCE_EXPR = (
    "shiftleft(nvl(octet_length(text), -1L), 32) + hash(text) AS precedence"
)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Clusters near-duplicate documents by the Hamming distance between their fingerprints.

    Null texts and texts with no words get fingerprint zero and are matched like any other. Rows
    with a null id are not clustered. Rows that share an id count as one document, represented by
    the longest text. Texts are never truncated, other columns are ignored, and empty input produces
    no clusters.

    Attributes:
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        radius: maximum Hamming distance between matching fingerprints.
        tile_size: approximate number of fingerprints per tile.
        bucket_size: approximate maximum number of distinct fingerprints per bucket.
            Neither size affects the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 16_384
    bucket_size: int = 2_000_000

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``fingerprint`` and ``component_id`` (the cluster's minimum id) per ``doc_id``."""
        fingerprint = map_texts(documents.sparkSession, self.fingerprints, "bigint")
        fingerprints = documents.filter("doc_id IS NOT NULL").select(
            col("doc_id").cast("bigint"),
            expr(_PRECEDENCE_EXPR),
            fingerprint.alias("fingerprint"),
        )
        fingerprints = summarize(
            fingerprints, ["doc_id"], fingerprint="max_by(fingerprint, precedence)"
        )
        fingerprints = materialize(fingerprints)
        nodes = materialize(
            summarize(fingerprints, ["fingerprint"], node="min(doc_id)")
        )
        edges = self.tile_pairs(nodes).mapInArrow(
            self._link_tiles, "a bigint, b bigint"
        )
        labeled = skew_join(nodes, connected_components(edges), ["node"])
        labeled = labeled.selectExpr(
            "fingerprint", "coalesce(component, node) AS component_id"
        )
        return skew_join(fingerprints, labeled, ["fingerprint"]).select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per cluster (the minimum id) and all null-id rows, with all columns."""
        canonical_ids = (
            self.components(documents).filter("doc_id = component_id").select("doc_id")
        )
        rows = documents.selectExpr(
            "bigint(doc_id) AS doc_id", _PRECEDENCE_EXPR, "struct(*) AS row"
        )
        unique_rows = top_n_per_group(rows, ["doc_id"], [desc("precedence")], places=1)
        deduplicated = unique_rows.join(
            canonical_ids.hint("merge"), "doc_id", "semi"
        ).select("row.*")
        return deduplicated.union(documents.filter("doc_id IS NULL"))

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes."""
        hashes, counts = self._shingle_hashes(texts)
        bin_offsets = 256 * np.repeat(np.arange(len(texts)), counts)
        votes = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little"
        )
        return pa.array(bits.view("<i8").ravel())

    def tile_pairs(self, nodes: DataFrame) -> DataFrame:
        """Tile the ``fingerprint`` and ``node`` rows and return one row per candidate tile pair."""
        group_keys = ["bucket", "ones"]
        masks = self.bucket_masks(nodes.count())
        bucket_exprs = [f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks]
        bucketed = nodes.selectExpr(
            "*",
            f"explode(array({', '.join(bucket_exprs)})) AS bucket",
            "bit_count(fingerprint) AS ones",
        )
        tile_counts = summarize(
            bucketed, group_keys, tiles=f"ceil(count(*) / {self.tile_size})"
        )
        tiles = summarize(
            skew_join(bucketed, tile_counts, group_keys, "inner"),
            [*group_keys, expr("pmod(xxhash64(fingerprint), tiles) AS tile")],
            members="collect_list(struct(fingerprint, node))",
        )
        tiles = materialize(tiles)
        probes = tiles.selectExpr(
            "bucket",
            f"explode(sequence(ones, ones + {self.radius})) AS ones",
            "struct(ones, tile) AS other_tile",
            "members AS others",
        )
        candidates = (
            skew_join(probes, tile_counts, group_keys, "inner")
            .withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
            .filter("other_tile <= struct(ones, tile)")
        )
        pairs = skew_join(candidates, tiles, [*group_keys, "tile"], "inner")
        # Rows are small relative to their compute cost, so partition by row count, not byte size.
        num_partitions = int(
            nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return pairs.repartition(
            num_partitions, *group_keys, "tile", "other_tile"
        ).select("members", "others")

    def bucket_masks(self, count: int) -> list[int]:
        """Return the bitmasks used to assign ``count`` fingerprints to buckets.

        With the bits split into ``radius`` + n blocks, matching fingerprints agree on at least n.
        There is one mask per combination of n blocks, using the smallest n that keeps the buckets
        small enough.
        """

        def fits_bucket_size(num_shared: int) -> bool:
            return count <= self.bucket_size << 64 * num_shared // max(
                1, self.radius + num_shared
            )

        num_shared = next(
            filter(fits_bucket_size, range(_MAX_SHARED_BLOCKS)), _MAX_SHARED_BLOCKS
        )
        num_blocks = self.radius + num_shared
        blocks = [
            sum(1 << bit for bit in range(start, 64, num_blocks))
            for start in range(num_blocks)
        ]
        masks = [sum(subset) for subset in combinations(blocks, num_shared)]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, flattened in text order, and the shingle count per text."""
        words = find_words(texts, NOT_SPACE)
        word_bytes, offsets = to_buffers(words.values)
        joined = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
        offsets = offsets + np.arange(len(offsets))
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        skipped_words = words.bounds - sizes_to_offsets(counts)
        first_words = np.arange(counts.sum()) + np.repeat(skipped_words[:-1], counts)
        starts = offsets[first_words]
        ends = offsets[first_words + np.repeat(widths, counts)] - 1
        shingles = (
            joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return (
            np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(ends)
            ),
            counts,
        )

    def _link_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(batch["members"], batch["others"]):
                combined = pa.concat_arrays([left_tile.values, right_tile.values])
                fingerprints, nodes = (field.to_numpy() for field in combined.flatten())
                roots = _spanning_forest(
                    fingerprints.view(np.uint64), len(left_tile), self.radius
                )
                has_edge = nodes != nodes[roots]
                if has_edge.any():
                    yield pa.record_batch(
                        {"a": nodes[has_edge], "b": nodes[roots[has_edge]]}
                    )


def _spanning_forest(fingerprints: np.ndarray, split: int, radius: int) -> np.ndarray:
    """Compare the fingerprints before ``split`` with the rest; return each one's component root."""
    left = fingerprints[:split]
    right = fingerprints[split:]
    roots = np.arange(len(fingerprints))
    step = max(1, _PAIRS_PER_STEP // len(right))
    for start in range(0, split, step):
        distances = np.bitwise_count(left[start : start + step, None] ^ right)
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        a, b = rows + start, columns + split
        is_distinct = fingerprints[a] != fingerprints[b]
        roots = _union_groups(roots, a[is_distinct], b[is_distinct])
    return roots


def _union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each ``a``, ``b`` pair, compressing paths to the minimum index."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
