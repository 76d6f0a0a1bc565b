"""CSV I/O in a spreadsheet-friendly dialect that round-trips strings losslessly."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from muster.sources import files
from muster.sources.store import next_folder

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_ROWS_PER_FILE = 250_000

# An explicit line separator preserves carriage returns in field values.
_LINE_END = "\n"
# Quotes are escaped by doubling; there is no other escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write ``df`` to a new folder. Nulls become empty fields; empty strings are quoted."""
    writer = df.write.options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS)
    writer.csv(folder, lineSep=_LINE_END, compression=compression)


def export_csv(
    df: DataFrame, output_dir: str, name: str, compression: str = "none"
) -> str:
    """Write ``df`` as the next version of the export ``name`` and return its folder."""
    folder = next_folder(df.sparkSession, files.join(output_dir, name))
    write_csv(df, folder, compression)
    return folder


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `export_csv`, failing on malformed records or a header mismatch."""
    return _reader(spark).csv(folder, schema=schema, lineSep=_LINE_END)


def read_csv_as_strings(spark: SparkSession, location: str) -> DataFrame:
    """Read an external CSV with a header row as string columns, failing on malformed records."""
    return _reader(spark).csv(location)


def _reader(spark: SparkSession) -> DataFrameReader:
    # By default Spark also reads quoted empty fields as null. With a nullValue sentinel that matches
    # no field, only unquoted empty fields are null.
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
