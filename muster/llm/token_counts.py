"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' token counts. Frequent pre-tokens are looked up
in a compact broadcast table; the rest are encoded through the worker's local cache. Pre-tokens are
never shuffled, and the counting itself needs no shuffle at all.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from muster.llm.batches import map_texts, slice_by_size
from muster.llm.corpus import sanitized_text
from muster.llm.encoders import TOKEN_DTYPE, Encoder
from muster.llm.words import WordHashTable, sizes_to_offsets
from muster.shipping import ship_library

# Together with the number of entries, these bound the size of the collect and the broadcast.
_MAX_ENTRY_BYTES = 32
_SAMPLE_TASKS = 4
_FREQUENCY_SCHEMA = pa.schema({"pre_token": pa.binary(), "times": pa.int64()})


def count_tokens(
    documents: DataFrame, encoder: Encoder, length_cache: WordHashTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids the tokenizer produces for the full text.

    BOS and EOS tokens are not counted, so null and empty texts get 0. Texts are never truncated.
    All rows are preserved, including duplicates and null ids, as are all columns except an existing
    ``n_tokens``. Empty input produces empty output.

    ``length_cache`` is a table from `build_token_length_cache` for the same tokenizer; pass one to
    reuse it across runs. Its contents affect only performance, never the counts.
    """
    spark = documents.sparkSession
    if length_cache is None:
        length_cache = build_token_length_cache(documents, encoder)
    broadcast_lookup = spark.sparkContext.broadcast((length_cache, encoder))

    def count_batch(texts: pa.Array) -> pa.Array:
        cache, worker_encoder = broadcast_lookup.value
        pre_tokens = worker_encoder.pre_tokens(texts)
        distinct, indices = pre_tokens.distinct()
        lengths = cache.get(
            distinct, otherwise=lambda misses: _token_lengths(worker_encoder, misses)
        )
        offsets = sizes_to_offsets(lengths.to_numpy()[indices])[pre_tokens.bounds]
        return pa.array(offsets[1:] - offsets[:-1])

    return documents.withColumn("n_tokens", map_texts(spark, count_batch, "bigint"))


def build_token_length_cache(
    documents: DataFrame,
    encoder: Encoder,
    entries: int = 1 << 17,
    sample_size: int = 10_000,
) -> WordHashTable:
    """Build a token count cache of up to ``entries`` frequent pre-tokens, under 64 bytes each.

    The cache is only an optimization, so sampling about ``sample_size`` documents is sufficient.
    """
    ship_library(documents.sparkSession)
    fraction = min(1.0, sample_size / max(1, documents.count()))

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_counts = _FREQUENCY_SCHEMA.empty_table()
        for texts in (
            batch[0][chunk] for batch in batches for chunk in slice_by_size(batch[0])
        ):
            counts = pa.table(
                encoder.pre_tokens(texts).values.value_counts().flatten(),
                _FREQUENCY_SCHEMA.names,
            )
            cacheable = counts.filter(
                pc.less_equal(pc.binary_length(counts[0]), _MAX_ENTRY_BYTES)
            )
            top_counts = _most_frequent(
                pa.concat_tables([top_counts, cacheable.cast(_FREQUENCY_SCHEMA)]),
                entries,
            )
        yield from top_counts.to_batches()

    sample = (
        documents.sample(fraction, seed=0)
        .select(sanitized_text())
        .repartition(_SAMPLE_TASKS)
    )
    partial_counts = sample.mapInArrow(
        count_pre_tokens, "pre_token binary, times bigint"
    ).toArrow()
    top_pre_tokens = (
        _most_frequent(partial_counts, entries)[0]
        .combine_chunks()
        .cast(pa.large_binary())
    )
    cache = WordHashTable(pa.int32())
    cache.add(top_pre_tokens, _token_lengths(encoder, top_pre_tokens))
    return cache


def _most_frequent(counts: pa.Table, entries: int) -> pa.Table:
    totals = counts.group_by("pre_token", use_threads=False).aggregate(
        [("times", "sum")]
    )
    totals = totals.select(["pre_token", "times_sum"]).rename_columns(
        _FREQUENCY_SCHEMA.names
    )
    return totals.take(pc.array_sort_indices(totals["times"], "descending")[:entries])


def _token_lengths(encoder: Encoder, pre_tokens: pa.Array) -> pa.Array:
    return pc.divide(
        pc.binary_length(encoder.encode(pre_tokens)), TOKEN_DTYPE.itemsize
    ).cast(pa.int32())
