"""Queries that run each operator with production settings on a corpus directory's full tables."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    expr,
    sha2,
    transform,
)

from muster.llm import sharding
from muster.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from muster.llm.credentials import CREDENTIAL_RULES, find_secrets
from muster.llm.decontamination import Decontaminator
from muster.llm.encoders import load_encoder
from muster.llm.licenses import build_default_catalogue, scan_licenses
from muster.llm.packing import Packer
from muster.llm.pseudonyms import pseudonymize
from muster.llm.simhash import SimHash
from muster.llm.token_counts import count_tokens
from muster.llm.toxicity import THRESHOLD, ToxicityModel, ToxicityTrainer
from muster.llm.vector_search import ApproximationFile, quantize_embeddings
from muster.sources.scratch import materialize, create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
# Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.muster.pseudonyms.secret"
_DEMO_KEY = "a public key for trial runs only"
# Selects the third of the documents that is held out from training.
HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 = 1"


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    components = SimHash().components(DOCUMENTS.read(spark, data_dir))
    return components.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match, its license notices, and their terms."""
    return scan_licenses(
        DOCUMENTS.read(spark, data_dir), build_default_catalogue(spark)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Assign each document a ``shard``, balanced by bytes, and a ``slot``, its position in it.

    Creates or rebalances the slot map in ``map_dir``, or creates a new one if that is not given.
    ``grown_shard`` is null, because finding which documents move to an added shard requires a
    rebalance.
    """
    records = sharding.with_size_and_hash(DOCUMENTS.read(spark, data_dir)).selectExpr(
        "doc_id", "size", "content", "crc32(coalesce(text, '')) AS text_crc32"
    )
    records = materialize(records)
    slot_map = sharding.balance_shards(
        records, shards, map_dir or create_scratch_folder(spark)
    )
    return sharding.place(records, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents outside the holdout set."""
    labels = LABELS.read(spark, data_dir).filter(f"NOT ({HOLDOUT_FILTER})")
    return ToxicityTrainer().fit(DOCUMENTS.read(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity_model(spark, data_dir).score(DOCUMENTS.read(spark, data_dir))
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_FILTER} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {THRESHOLD}D) AS predicted",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence secrets, plus all spans found."""
    strong_kinds = [rule.kind for rule in CREDENTIAL_RULES if not rule.is_weak]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with benchmark passages and the items it matches."""
    matches = Decontaminator().find(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the kind and span of each pseudonym.

    Reads the key from the session's `PSEUDONYM_KEY_CONF`. If unset, warns and uses a public demo key.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo the pseudonyms.",
            stacklevel=2,
        )
    return pseudonymize(DOCUMENTS.read(spark, data_dir), key.encode()).selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_replaced", "pseudonyms"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    documents = DOCUMENTS.read(spark, data_dir)
    packer = Packer()
    chunks = packer.cut(documents, load_encoder(tokenizer)).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "salt"
    )
    return packer.place(chunks, packer.count_groups(documents))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product of each vector whose id is divisible by 100."""
    vectors = quantize_embeddings(EMBEDDINGS.read(spark, data_dir))
    return ApproximationFile.build(vectors).search(vectors.filter("vec_id % 100 = 0"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    return count_tokens(
        DOCUMENTS.read(spark, data_dir), load_encoder(tokenizer)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )
