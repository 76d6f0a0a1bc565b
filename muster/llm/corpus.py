"""Corpus table definitions and helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from muster.sources.tables import Source


class CorpusTable(Source):
    """An externally written table. Extra columns are allowed; declared ones are cast to the schema."""

    def read_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        df = spark.read.parquet(self.location(spark, data_dir))
        present_fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if field.name in df.columns
        ]
        return df.withColumns(
            {f.name: col(f.name).cast(f.dataType) for f in present_fields}
        )


DOCUMENTS = CorpusTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = CorpusTable("labels", "doc_id bigint, toxic int")
BENCHMARK = CorpusTable("benchmark", "item_id string, text string")
EMBEDDINGS = CorpusTable("embeddings", "vec_id bigint, embedding array<double>")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_edited_text(documents: DataFrame, edited_text: Column) -> DataFrame:
    """Replace ``text`` where ``edited_text`` is not null, and update ``n_chars`` if present."""
    temp_col = unique_column_name(documents, "_edited")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(length(temp_col), "n_chars")
    return (
        documents.withColumn(temp_col, edited_text).withColumns(updates).drop(temp_col)
    )


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared with other texts."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))
