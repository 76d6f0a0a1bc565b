"""Detect and remove benchmark passages in training documents.

Benchmark items are indexed in a generalised suffix automaton, which is broadcast so that documents
are scanned without a shuffle. Each automaton holds a size-bounded shard of the benchmark. Every
additional shard costs one more scan of the corpus, whose sparse findings are joined back in.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from muster.llm.batches import map_texts
from muster.llm.corpus import (
    row_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from muster.llm.spans import replace_spans
from muster.llm.suffix_automaton import Pattern, SuffixAutomaton
from muster.llm.words import LETTER_OR_DIGIT, find_words
from muster.operators.grouping import summarize
from muster.sources.scratch import materialize

# Placeholder for a removed passage. It counts as a word, so its neighbours cannot form a new match.
GAP_MARK = "[…]"

_UNKNOWN_WORD_ID = -1
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FINDING_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,"
    " spans array<struct<start: bigint, end: bigint>>"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FINDING_TYPE = pa.struct(
    dict.fromkeys(["n_words", "n_hit", "longest_match"], pa.int64())
    | {"item_ids": pa.list_(pa.string()), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a benchmark table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Null texts have no words, and an item without words matches nothing. Items with a null id are
    matched but not listed; duplicate item ids are listed once. Results depend only on a document's
    full text, so duplicate rows and rows with a null id are handled like any other. Other columns
    pass through unless an output column has the same name. An empty benchmark yields no leaks, and
    an empty documents table produces empty output.

    Attributes:
        min_words: sharing at least this many consecutive words with an item counts as a leak.
        min_coverage: a shorter match also counts if it covers at least this fraction of its item.
        max_hit_share: `clean` drops documents whose fraction of leaked words exceeds this threshold.
        automaton_bytes: approximate bytes of item text per automaton. Memory use is ten times that
            on every worker, and eighty times that during construction.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    max_hit_share: float = 0.5
    automaton_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be at least 1, and min_coverage over 0 and at most 1"
            )

    def find(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add columns describing each document's overlap with the benchmark.

        ``n_words`` is the word count and ``n_hit`` the number of leaked words. ``spans`` holds the
        leaked ranges as ``start`` and exclusive ``end`` offsets in code points. ``item_ids`` lists the
        leaked items, sorted as strings. ``longest_match`` is the length in words of the longest
        contiguous match between a leak and an item.
        """
        finding_col = unique_column_name(documents, "_finding")
        return with_struct_fields(
            self._with_finding(documents, benchmark, finding_col), col(finding_col)
        ).drop(finding_col)

    def clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Replace every leak with `GAP_MARK`, and drop documents that exceed ``max_hit_share``."""
        finding_col = unique_column_name(documents, "_finding")
        finding = col(finding_col)
        retained_docs = self._with_finding(documents, benchmark, finding_col).filter(
            finding["n_hit"] <= self.max_hit_share * finding["n_words"]
        )
        return replace_spans(retained_docs, finding["spans"], GAP_MARK).drop(
            finding_col
        )

    def _with_finding(
        self, documents: DataFrame, benchmark: DataFrame, output_col: str
    ) -> DataFrame:
        *other_shards, last_shard = self._shares(benchmark)
        null_findings = lit(None).cast(f"array<struct<{_FINDING_SCHEMA}>>")
        if not other_shards:
            return documents.withColumn(
                output_col, self._scan(last_shard, null_findings)
            )
        key_col = unique_column_name(documents, "_key")
        scans = [
            documents.select(
                row_key().alias(key_col),
                self._scan(items, null_findings).alias(output_col),
            )
            for items in other_shards
        ]
        leaks = reduce(
            DataFrame.union,
            [materialize(s.filter(f"{output_col}.n_hit > 0")) for s in scans],
        )
        prior_findings = summarize(
            leaks, [key_col], **{output_col: collect_set(output_col)}
        )
        joined = (
            documents.withColumn(key_col, row_key())
            .join(prior_findings, key_col, "left")
            .drop(key_col)
        )
        return joined.withColumn(output_col, self._scan(last_shard, col(output_col)))

    def _shares(self, benchmark: DataFrame) -> list[DataFrame]:
        """Hash-partition the distinct items into shards of about ``automaton_bytes`` each."""
        items = benchmark.select(
            col("item_id").cast("string"), sanitized_text().alias("text")
        )
        total_bytes = items.selectExpr(
            "sum(octet_length(concat_ws(' ', item_id, text)))"
        ).first()[0]
        n_shards = math.ceil((total_bytes or 1) / self.automaton_bytes)
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        return [items.filter(shard_id == shard).distinct() for shard in range(n_shards)]

    def _scan(self, items: DataFrame, prior_findings: Column) -> Column:
        spark = items.sparkSession
        index = spark.sparkContext.broadcast(_BenchmarkIndex(items.toArrow(), self))
        return map_texts(
            spark,
            lambda *columns: index.value.scan(*columns),
            _FINDING_SCHEMA,
            prior_findings,
        )


class _BenchmarkIndex:
    """The vocabulary and suffix automaton for one shard of benchmark items."""

    def __init__(self, items: pa.Table, config: Decontaminator) -> None:
        words = find_words(items["text"].combine_chunks(), LETTER_OR_DIGIT)
        self._vocabulary, word_ids = words.distinct()
        coverage_lengths = np.ceil(
            np.round(config.min_coverage * words.counts(), 9)
        ).astype(int)
        window_sizes = np.minimum(coverage_lengths, config.min_words)
        sequences = map(memoryview, np.split(word_ids, words.bounds[1:-1]))
        self._automaton = SuffixAutomaton(
            list(map(Pattern, sequences, window_sizes.tolist()))
        )
        self._item_ids = items["item_id"].to_pylist()
        # Per word, the smallest window size of any item containing it. The last entry is for unknown words.
        self._shortest = np.full(
            len(self._vocabulary) + 1, np.iinfo(np.int32).max, np.int32
        )
        np.minimum.at(self._shortest, word_ids, np.repeat(window_sizes, words.counts()))
        # Bitmap of the hashes of the word bigrams that occur in the items.
        self._follows = np.zeros(8 * len(word_ids) + 1, bool)
        self._follows[self._pair_hashes(word_ids)] = True

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        """Return the finding for each text, merged with its ``prior_findings`` from other shards."""
        words = find_words(texts, LETTER_OR_DIGIT)
        word_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
        )
        matches = defaultdict(list)
        for start, end in self._promising_runs(word_ids, words.bounds):
            text_idx = int(words.bounds.searchsorted(start, "right")) - 1
            offset = start - int(words.bounds[text_idx])
            for position, length, state in self._automaton.scan(
                word_ids[start:end].tolist()
            ):
                matches[text_idx].append((offset + position, length, state))

        findings = [(count, 0, 0, [], []) for count in words.counts().tolist()]
        for text_idx in {*matches, *np.flatnonzero(prior_findings.is_valid()).tolist()}:
            prior = prior_findings[text_idx].as_py() or []
            findings[text_idx] = self._finding(
                texts[text_idx].as_py(), matches[text_idx], prior
            )
        return pa.array(findings, _FINDING_TYPE)

    def _promising_runs(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> list[list[int]]:
        """Return the candidate word ranges to scan with the automaton.

        The automaton resets at each text boundary and at each bigram that occurs in no item. Ranges
        between these boundaries that are too short for a window cannot match and are pruned.
        """
        in_vocabulary = word_ids != _UNKNOWN_WORD_ID
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = ~(
            in_vocabulary[:-1]
            & in_vocabulary[1:]
            & self._follows[self._pair_hashes(word_ids)]
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        long_enough = np.diff(split_points) >= np.minimum.reduceat(
            self._shortest[word_ids], split_points[:-1]
        )
        return np.column_stack([split_points[:-1], split_points[1:]])[
            long_enough
        ].tolist()

    def _pair_hashes(self, word_ids: np.ndarray) -> np.ndarray:
        return (word_ids[:-1] * np.int64(2_654_435_761) + word_ids[1:]) % len(
            self._follows
        )

    def _finding(
        self, text: str, matches: list[tuple], prior_findings: list[dict]
    ) -> tuple:
        word_spans = np.fromiter(
            (word.span() for word in _WORD_PATTERN.finditer(text)), (np.int64, 2)
        )
        starts, ends = word_spans.T.copy()
        hit_mask, windows = np.zeros(len(starts), bool), set()
        for last_idx, length, state in matches:
            matched_windows = set(self._automaton.windows(length, state))
            hit_mask[last_idx + 1 - max(matched_windows)[0] : last_idx + 1] = True
            windows |= matched_windows
        matched_patterns = (
            self._automaton.patterns(start, stop) for _, start, stop in windows
        )
        item_ids = {
            self._item_ids[item_idx] for item_idx in set().union(*matched_patterns)
        }
        lengths = [length for _, length, _ in matches]
        for finding in prior_findings:
            item_ids.update(finding["item_ids"])
            lengths.append(finding["longest_match"])
            for span in finding["spans"]:
                hit_mask[slice(*starts.searchsorted([span["start"], span["end"]]))] = (
                    True
                )
        edges = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
        spans = list(zip(starts[edges[::2]].tolist(), ends[edges[1::2] - 1].tolist()))
        return (
            len(hit_mask),
            int(hit_mask.sum()),
            max(lengths),
            sorted(item_ids - {None}),
            spans,
        )
