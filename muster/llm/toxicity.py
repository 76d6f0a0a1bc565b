"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and the prefixes of its longer words, hashed to 31 bits. Each term has
a weight and a few latent factors, so the model learns pairwise interactions: for example, an insult
combined with the name of a group, where either alone is harmless.

The model selects terms significantly associated with toxic texts, plus the most frequent terms,
which may matter only in interactions. This keeps long texts from accumulating noise. Training is
distributed using iterative parameter mixing (McDonald et al., 2010), and scoring needs no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from muster.llm.batches import map_texts
from muster.llm.factorization import FactorizationMachine, SparseRows
from muster.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    find_words,
    hashes,
    sizes_to_offsets,
)
from muster.operators.grouping import summarize, top_n_per_group
from muster.sources.scratch import materialize, temporary_folder
from muster.sources.store import StoredTable

THRESHOLD = 0.7

_STEM_LENGTH = 5
# Critical value of the G-test at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# Feature value for context terms. Predictive terms use the toxic rate of the texts containing them.
_CONTEXT_VALUE = 0.03
_STEPS_PER_PASS = 300
_INITIAL_LEARNING_RATE = 0.5
_MODEL_SCHEMA = (
    "terms array<int>, values array<double>, parameters array<array<double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization ``machine`` whose features are the sorted hashed ``terms``.

    A score depends only on the full text, so duplicate rows and rows with a null id are scored like
    any other. Other columns pass through, except that an existing ``toxicity`` is overwritten.
    Empty input gives empty output.
    """

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity``, from 0 to 1. Null and empty texts are scored from the bias alone."""
        return documents.withColumn("toxicity", self._toxicity(documents.sparkSession))

    def reject(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop the documents that score ``threshold`` or more."""
        return documents.filter(self._toxicity(documents.sparkSession) < threshold)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a new version at ``location``."""
        arrays = self.terms, self.machine.values, self.machine.parameters
        model_df = spark.createDataFrame(
            [[array.tolist() for array in arrays]], _MODEL_SCHEMA
        )
        StoredTable(spark, location, _MODEL_SCHEMA).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        row = StoredTable(spark, location, _MODEL_SCHEMA).read().first()
        if row is None:
            raise FileNotFoundError(f"There is no model at {location}.")
        terms, values, parameters = map(np.array, row)
        return cls(terms, FactorizationMachine(values, parameters))

    def _toxicity(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        def score(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            rows = _term_sets(
                _words(texts), lambda hashed: _feature_indices(model.terms, hashed)
            )
            return pa.array(model.machine.probabilities(rows))

        return map_texts(spark, score, "double")


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a `ToxicityModel`.

    Attributes:
        max_examples: maximum number of labelled documents to train on, sampled by id hash.
        telling_terms: maximum number of terms selected as predictive of toxicity.
        context_terms: number of most frequent terms to keep in addition.
        factors: latent factors per term. With 0, the model is additive.
        group_size: approximate number of training examples per task.
        passes: number of training passes, each followed by parameter averaging.
    """

    max_examples: int = 100_000
    telling_terms: int = 16_384
    context_terms: int = 256
    factors: int = 4
    group_size: int = 8192
    passes: int = 3

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model using ``labels`` with columns ``doc_id`` and ``toxic``.

        Labels other than 0 and 1 are ignored, and a document with both is toxic. Duplicate and
        near-duplicate texts count once. Unless both classes are present, all texts score the same.
        """
        with temporary_folder(documents.sparkSession) as temp_dir:
            examples = materialize(self._examples(documents, labels), temp_dir)
            n_examples, n_toxic = examples.selectExpr(
                "count(*)", "count_if(toxic = 1)"
            ).first()
            terms, values = self._choose_terms(examples, n_examples, n_toxic, temp_dir)
            bias = math.log((n_toxic + 1) / (n_examples - n_toxic + 1))
            machine = FactorizationMachine.untrained(values, self.factors, bias)
            if len(terms):
                groups = materialize(
                    self._groups(examples, n_examples, terms), temp_dir
                )
                for epoch in range(self.passes):
                    machine = _train_and_average(
                        machine, groups, _INITIAL_LEARNING_RATE / 2**epoch, seed=epoch
                    )
        return ToxicityModel(terms, machine)

    def _examples(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        sample = summarize(valid_labels, ["doc_id"], toxic="max(toxic)")
        sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(self.max_examples)
        features = map_texts(
            documents.sparkSession, _featurize, "terms array<int>, family bigint"
        )
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .select("toxic", features.alias("text"))
            .select("toxic", "text.*")
        )
        return top_n_per_group(
            examples, ["family", "toxic"], [xxhash64("terms")], places=1
        )

    def _choose_terms(
        self, examples: DataFrame, n_examples: int, n_toxic: int, temp_dir: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the model's terms and return them sorted, with their feature values."""
        if n_toxic in (0, n_examples):
            return np.empty(0, np.int32), np.empty(0)
        occurrences = examples.selectExpr("explode(terms) AS term", "toxic")
        term_counts = summarize(
            occurrences, ["term"], texts="count(*)", toxic="sum(toxic)"
        )
        term_counts = materialize(term_counts.filter("texts > 1"), temp_dir)
        doc_freq = col("texts")
        toxic_doc_freq = col("toxic")
        g_stat = 2 * (
            _log_likelihood(toxic_doc_freq, doc_freq)
            + _log_likelihood(n_toxic - toxic_doc_freq, n_examples - doc_freq)
            - _log_likelihood(lit(n_toxic), lit(n_examples))
        )
        toxic_rate = (toxic_doc_freq + n_toxic / n_examples) / (doc_freq + 1)
        predictive = term_counts.filter(
            (g_stat >= _CHI_SQUARE_THRESHOLD) & (toxic_rate > n_toxic / n_examples)
        )
        predictive = predictive.orderBy(g_stat.desc(), "term").limit(self.telling_terms)
        frequent = term_counts.orderBy(doc_freq.desc(), "term").limit(
            self.context_terms
        )
        values = {row.term: _CONTEXT_VALUE for row in frequent.collect()}
        values.update(
            predictive.select(
                "term", greatest(toxic_rate, lit(_CONTEXT_VALUE))
            ).collect()
        )
        terms = sorted(values)
        return np.array(terms, np.int32), np.array([values[term] for term in terms])

    def _groups(
        self, examples: DataFrame, n_examples: int, terms: np.ndarray
    ) -> DataFrame:
        """Encode each example's selected terms as ``features`` and assign it a training group."""

        def encode_terms(hashed: pa.Array) -> pa.Array:
            rows = _from_list_array(hashed)
            features = _feature_indices(terms, rows.indices)
            in_vocab = features >= 0
            return _to_list_array(
                SparseRows(features[in_vocab], sizes_to_offsets(in_vocab)[rows.bounds])
            )

        group = pmod(xxhash64("family"), lit(math.ceil(n_examples / self.group_size)))
        features = arrow_udf(encode_terms, "array<int>")("terms")
        return examples.select(
            group.alias("group"), "family", "toxic", features.alias("features")
        )


def _train_and_average(
    machine: FactorizationMachine, groups: DataFrame, learning_rate: float, seed: int
) -> FactorizationMachine:
    """Train on each group independently and average the parameters, weighted by group size."""

    def train_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("family", "ascending"), ("toxic", "ascending")])
        rows = _from_list_array(group["features"].combine_chunks())
        fitted = machine.trained(
            rows, group["toxic"].to_numpy(), _STEPS_PER_PASS, learning_rate, seed
        )
        result = {"size": [len(rows)], "parameters": [fitted.parameters.ravel()]}
        return pa.table({"group": group["group"][:1], **result})

    schema = "group bigint, size bigint, parameters array<double>"
    results = (
        groups.groupBy("group")
        .applyInArrow(train_group, schema)
        .toArrow()
        .sort_by("group")
    )
    parameters = np.stack(results["parameters"].to_numpy())
    mean = np.average(parameters, axis=0, weights=results["size"].to_numpy())
    return FactorizationMachine(machine.values, mean.reshape(machine.parameters.shape))


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood at the maximum-likelihood success rate."""

    def x_log_x(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return x_log_x(successes) + x_log_x(trials - successes) - x_log_x(trials)


def _words(texts: pa.Array) -> Words:
    return find_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)


def _term_sets(words: Words, encode: Callable[[np.ndarray], np.ndarray]) -> SparseRows:
    """Map term hashes to ids with ``encode`` and return each text's distinct non-negative ids."""
    distinct, indices = words.distinct()
    vocab = distinct.cast(pa.large_string())
    row_keys = words.owners() << 32
    stems = pc.binary_replace_slice(
        pc.utf8_slice_codeunits(vocab, 0, _STEM_LENGTH), 0, 0, "^"
    )
    word_ids, stem_ids = (
        encode((hashes(terms) >> 33).astype(np.int64)) for terms in (vocab, stems)
    )
    stem_ids[pc.utf8_length(vocab).to_numpy() <= _STEM_LENGTH] = -1
    keys = np.concatenate([row_keys | word_ids[indices], row_keys | stem_ids[indices]])
    keys = np.sort(keys[keys >= 0])
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return SparseRows(
        keys & 0xFFFFFFFF, keys.searchsorted(np.arange(len(words.bounds)) << 32)
    )


def _feature_indices(terms: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Return the index of each hashed term in ``terms``, or -1 if it is absent."""
    indices = pc.index_in(pa.array(hashed, pa.int64()), pa.array(terms, pa.int64()))
    return indices.fill_null(-1).to_numpy().astype(np.int64)


def _featurize(texts: pa.Array) -> pa.Array:
    """Return each text's hashed ``terms`` and its ``family``, a MinHash of its word trigrams."""
    words = _words(texts)
    distinct, indices = words.distinct()
    hashed = hashes(distinct)[indices]
    trigram_hashes = 3 * hashed[:-2] + 5 * hashed[1:-1] + 7 * hashed[2:]
    minhashes = [
        (
            trigram_hashes[start : end - 2].min()
            if end - start > 2
            else hashed[start:end].sum()
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
    terms = _to_list_array(_term_sets(words, lambda hashed: hashed))
    minhashes = np.array(minhashes, np.uint64).view(np.int64)
    return pa.StructArray.from_arrays([terms, minhashes], ["terms", "family"])


def _to_list_array(rows: SparseRows) -> pa.Array:
    return pa.ListArray.from_arrays(rows.bounds, rows.indices.astype(np.int32))


def _from_list_array(lists: pa.Array) -> SparseRows:
    return SparseRows(
        lists.flatten().to_numpy(), sizes_to_offsets(lists.value_lengths().to_numpy())
    )
