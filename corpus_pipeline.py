"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains the labels and the benchmark. Every stage except the last returns documents.
"""

from pyspark.sql import DataFrame, SparkSession

from muster.llm.corpus import BENCHMARK, DOCUMENTS
from muster.llm.credentials import redact_secrets
from muster.llm.decontamination import Decontaminator
from muster.llm.encoders import load_encoder
from muster.llm.packing import Packer
from muster.llm.queries import PACKING_TOKENIZER, toxicity_model
from muster.llm.simhash import SimHash
from muster.sources.scratch import materialize, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on corpus labels. Null text is scored as empty."""
    return toxicity_model(spark, sf_dir).reject(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates.

    Null and blank texts form a single group. Rows with a null id are always kept.
    """
    return SimHash(shingle_words=4, radius=4).deduplicate(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null texts are kept."""
    return Decontaminator().clean(docs, BENCHMARK.read(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Null and credential-free texts are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with ``doc_ids``. Null text yields only an end token."""
    return Packer().sequences(docs, load_encoder(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared folder."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))
