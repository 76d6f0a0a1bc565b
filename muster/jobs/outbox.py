"""The outbox table, where jobs queue messages for the delivery job to send.

Message ids are derived from region, kind, occasion and subject, so writes are idempotent: a rerun
produces the same ids and cannot queue a message twice.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, format_string, lit, sha2, to_json

from muster.operators.grouping import summarize
from muster.sources import files
from muster.sources.store import StoredTable

_MESSAGE_SCHEMA = (
    "message_id string, run_date date, region string, kind string, subject string, items bigint,"
    " message string"
)


def message_table(spark: SparkSession, location: str) -> StoredTable:
    """Return a message table. For a digest, ``subject`` is the recipient and ``items`` the entry count."""
    return StoredTable(spark, location, _MESSAGE_SCHEMA, ["message_id"])


def outbox_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return message_table(spark, files.join(output_dir, "outbox"))


def build_messages(
    df: DataFrame, kind: str, occasion: object, run_date: date
) -> DataFrame:
    """Build messages from rows with ``region``, ``subject``, ``items`` and ``message``.

    There is one message id per region, ``kind``, subject and ``occasion`` (e.g. a run date or year).
    """
    message_key = to_json(array("region", lit(kind), lit(str(occasion)), "subject"))
    return df.withColumns(
        {
            "message_id": sha2(message_key, 256),
            "run_date": lit(run_date),
            "kind": lit(kind),
        }
    )


def build_region_summaries(
    messages: DataFrame, fact: DataFrame, subject: str, run_date: date
) -> DataFrame:
    """Build a summary with the count of ``messages`` for every region in the fact table."""
    zero_counts = fact.selectExpr("region", "0 AS items")
    counts = summarize(
        zero_counts.union(messages.selectExpr("region", "1 AS items")),
        ["region"],
        items="sum(items)",
    )
    template = f"Run of {run_date} finished for %s. Number of {subject}: %d."
    text = format_string(template, "region", "items")
    summaries = counts.withColumns({"subject": lit(subject), "message": text})
    return build_messages(summaries, "summary", run_date, run_date)
