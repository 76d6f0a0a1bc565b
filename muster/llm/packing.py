"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split into chunks only if it exceeds the sequence length. Chunks are hash-partitioned
into groups whose size is independent of the corpus size, and each group is packed separately. The
result depends only on the input rows and a seed, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from muster.llm.batches import map_texts
from muster.llm.corpus import unique_column_name
from muster.llm.encoders import TOKEN_DTYPE, Encoder
from muster.llm.words import sizes_to_offsets, from_buffers, to_buffers
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.operators.partitioning import prevent_large_broadcast
from muster.shipping import ship_library
from muster.sources.scratch import materialize

# Per-row overhead added to the text size, so that groups of empty documents are also bounded.
_ROW_BYTES = 64
_COPIES_PER_RUN = 4096
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, input_ids array<int>,"
    " doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>"
)


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin it fits in; return the bin indices and in-bin offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree, so finding and updating the first bin that fits takes logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than a sequence of {capacity}.")
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _add_salt(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``salt`` that distinguishes rows sharing an id (or null).

    Identical rows differ only in their order, which can change on a task retry, so they are counted
    and regenerated with a copy index. Rows with a unique id get a null salt.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(doc_id) AS id_hash"
    )
    dup_ids = (
        summarize(texts, ["id_hash"], rows="count(*)")
        .filter("rows > 1")
        .select("id_hash")
    )
    dup_ids = prevent_large_broadcast(materialize(dup_ids))
    unique, duplicates = (
        skew_join(texts, dup_ids, ["id_hash"], how) for how in ("anti", "semi")
    )
    ranges = summarize(duplicates, ["doc_id", "text"], last="count(*) - 1").withColumn(
        "first", expr(f"explode(sequence(0L, last, {_COPIES_PER_RUN}))")
    )
    # Small rows explode into many copies, so fix the partition count to avoid coalescing by size.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    copies = ranges.repartition(num_partitions, "doc_id", "text", "first").withColumn(
        "copy",
        expr(f"explode(sequence(first, least(last, first + {_COPIES_PER_RUN - 1})))"),
    )
    salted = copies.selectExpr("doc_id", "text", "xxhash64(text, copy) AS salt")
    return unique.selectExpr("doc_id", "text", "bigint(NULL) AS salt").union(salted)


@dataclass(frozen=True)
class Packer:
    """Splits documents into chunks and packs the chunks into sequences.

    A null or empty text yields one chunk containing only the end token. Duplicate rows are packed
    once per occurrence and rows with a null id are packed normally; neither causes group skew.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input yields no sequences.

    Attributes:
        capacity: the maximum number of tokens per sequence.
        end_token: the token id appended to every document.
        pad_token: the token id used to pad sequences.
        group_bytes: the approximate text size per group. Each group wastes about half a sequence.
        seed: the hash seed used to assign chunks to groups.
    """

    capacity: int = 4096
    end_token: int = 2
    pad_token: int = 0
    group_bytes: int = 4 << 20
    seed: int = 0

    def sequences(self, documents: DataFrame, encoder: Encoder) -> DataFrame:
        """Return one row per sequence, with ``input_ids`` and the non-padding count ``n_tokens``.

        A sequence is padded to the capacity unless its length is a power of two. ``doc_ids``,
        ``starts`` and ``lengths`` describe its chunks in order, for attention masks and lineage.
        """
        chunks = self.cut(documents, encoder)
        groups = self.count_groups(documents)
        return self._per_group(chunks, groups, self._assemble, _SEQUENCE_SCHEMA)

    def count_groups(self, documents: DataFrame) -> int:
        """Return the number of groups needed for each to hold about ``group_bytes`` of text."""
        total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
        return math.ceil(
            (documents.agg(total_bytes).first()[0] or 1) / self.group_bytes
        )

    def cut(self, documents: DataFrame, encoder: Encoder) -> DataFrame:
        """Tokenize documents and split them into chunks, returning one row per chunk.

        The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` and ``salt``.
        ``ids`` holds little-endian uint32 token ids, and ``start`` is the chunk's offset within the
        document's ``doc_tokens`` tokens. ``salt`` distinguishes documents that share an id.
        """
        broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)
        encoded = map_texts(
            documents.sparkSession,
            lambda texts: self._encode(texts, broadcast_encoder.value),
            "doc_tokens bigint, pieces array<binary>",
        )
        return (
            _add_salt(documents)
            .select("doc_id", "salt", encoded.alias("encoded"))
            .selectExpr(
                "doc_id",
                "salt",
                "encoded.doc_tokens",
                "posexplode(encoded.pieces) AS (nth, ids)",
            )
            .selectExpr(
                "doc_id",
                f"nth * {self.capacity}L AS start",
                f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS length",
                "doc_tokens",
                "ids",
                "salt",
            )
        )

    def place(self, chunks: DataFrame, groups: int) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

        Ties on length are broken by ``doc_id`` and ``start``. Include the ``salt`` column from
        `cut` in the input if ids may be null or duplicated; it is dropped from the output.
        """
        chunks = chunks.drop("sequence_id", "offset")
        schema = (
            StructType(list(chunks.schema))
            .add("sequence_id", "long")
            .add("offset", "long")
        )
        return self._per_group(chunks, groups, lambda packed: packed, schema).drop(
            "salt"
        )

    def _encode(self, texts: pa.Array, encoder: Encoder) -> pa.Array:
        pre_tokens = encoder.pre_tokens(texts)
        distinct, indices = pre_tokens.distinct()
        data, offsets = to_buffers(encoder.encode(distinct).take(indices))
        bounds = offsets[pre_tokens.bounds] // TOKEN_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_DTYPE), bounds[1:], self.end_token)
        doc_tokens = np.diff(bounds) + 1
        num_full_chunks, remainder = np.divmod(doc_tokens - 1, self.capacity)
        chunk_bounds = sizes_to_offsets(num_full_chunks + 1)
        lengths = np.full(chunk_bounds[-1], self.capacity)
        lengths[chunk_bounds[1:] - 1] = remainder + 1
        chunks = from_buffers(
            ids, sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [doc_tokens, pa.ListArray.from_arrays(chunk_bounds, chunks)],
            ["doc_tokens", "pieces"],
        )

    def _per_group(
        self,
        chunks: DataFrame,
        groups: int,
        postprocess: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        ship_library(chunks.sparkSession)
        group_col = unique_column_name(chunks, "_group")
        key_cols = [
            column for column in ("doc_id", "start", "salt") if column in chunks.columns
        ]

        def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            sort_keys = [
                ("length", "descending"),
                *((column, "ascending") for column in key_cols),
            ]
            group = group.drop_columns(group_col).sort_by(sort_keys)
            bins, offsets = first_fit(
                group["length"].to_numpy().tolist(), self.capacity
            )
            group = group.append_column(
                "sequence_id", [np.array(bins) * groups + key[0].as_py()]
            )
            return postprocess(group.append_column("offset", [offsets]))

        # Hash each chunk to a group independently, so one long document cannot cause skew.
        group_id = pmod(xxhash64(lit(self.seed), *key_cols, "length"), lit(groups))
        return (
            chunks.withColumn(group_col, group_id)
            .groupBy(group_col)
            .applyInArrow(pack_group, schema)
        )

    def _assemble(self, packed: pa.Table) -> pa.Table:
        packed = packed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_ids, first_indices = np.unique(
            packed["sequence_id"].to_numpy(), return_index=True
        )
        n_tokens = np.add.reduceat(packed["length"].to_numpy(), first_indices)
        padding = np.where(np.bitwise_count(n_tokens) == 1, 0, self.capacity - n_tokens)
        ids = (
            to_buffers(packed["ids"].combine_chunks())[0]
            .view(TOKEN_DTYPE)
            .astype(np.int32)
        )
        padded = np.insert(ids, np.repeat(np.cumsum(n_tokens), padding), self.pad_token)
        columns = {
            "sequence_id": sequence_ids,
            "n_tokens": n_tokens,
            "input_ids": pa.ListArray.from_arrays(
                sizes_to_offsets(n_tokens + padding), padded
            ),
        }
        chunk_bounds = np.append(first_indices, len(packed))
        for name in ("doc_id", "start", "length"):
            values = packed[name].combine_chunks()
            columns[f"{name}s"] = pa.ListArray.from_arrays(chunk_bounds, values)
        return pa.table(columns)
