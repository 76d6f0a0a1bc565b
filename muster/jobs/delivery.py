"""Deliver outbox messages through a sender, tracking progress in a persistent delivery log.

Delivery is at-least-once: each batch is logged after its sender returns, so an interruption or a
lost executor can resend part of one batch. Senders deduplicate on ``message_id``.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from muster.jobs.awards import grant_awards
from muster.jobs.digest import queue_digests
from muster.jobs.fact import store_fact
from muster.jobs.outbox import message_table, outbox_table
from muster.plans.fact.attendance import FactSources
from muster.settings import AWARD_YEAR, HOME_SITE_WEEKS, LEDGER_YEAR, RUN_DATE
from muster.sources import files
from muster.sources.scratch import materialize, create_scratch_folder, temporary_folder
from muster.sources.store import StoredTable
from muster.sources.tables import SITE_LEADERS

Sender = Callable[[DataFrame], None]


def delivery_log_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return message_table(spark, files.join(output_dir, "delivery_log"))


def make_folder_sender(spark: SparkSession, folder: str) -> Sender:
    """Create a sender that simulates the chat service by upserting messages into a table by id."""
    sent_table = message_table(spark, folder)
    # Compact earlier deliveries up front so that no batch blocks on a rewrite.
    sent_table.compact()
    return partial(sent_table.merge, compact=False)


def make_client_sender(connect: Callable[[], Callable[[Row], object]]) -> Sender:
    """Create a chat client sender. Each task calls ``connect`` for a function that posts a row."""

    def post_partition(messages: Iterable[Row]) -> None:
        post = connect()
        for message in messages:
            post(message)

    return lambda batch: batch.foreachPartition(post_partition)


def deliver(
    spark: SparkSession,
    output_dir: str,
    sender: Sender,
    wave_size: int = 10_000,
    stop_after: int | None = None,
) -> DataFrame:
    """Send the outbox messages that are not yet in the delivery log, and return the log.

    Digests and awards are sent in batches of about ``wave_size``, followed by their summaries.
    ``stop_after`` limits the number of batches, leaving the rest for the next call.
    """
    log = delivery_log_table(spark, output_dir)
    with temporary_folder(spark) as temp_dir:
        pending = materialize(
            log.absent(outbox_table(spark, output_dir).read()), temp_dir
        )
        phases = (
            pending.filter(f"kind {operator} 'summary'") for operator in ("!=", "=")
        )
        batches = chain.from_iterable(
            _iter_batches(messages, wave_size, temp_dir) for messages in phases
        )
        for batch in islice(batches, stop_after):
            sender(batch)
            log.merge(batch, compact=False)
    log.compact()
    return log.read()


def _iter_batches(
    messages: DataFrame, batch_size: int, temp_dir: str
) -> Iterator[DataFrame]:
    """Yield hash-bucketed batches, materialized in batch order so each scans only its own data."""
    num_batches = math.ceil(messages.count() / batch_size)
    if not num_batches:
        return
    bucketed = messages.withColumn(
        "wave", pmod(xxhash64("message_id"), lit(num_batches))
    )
    bucketed = materialize(bucketed.orderBy("wave"), temp_dir)
    for batch_id in range(num_batches):
        yield bucketed.filter(col("wave") == batch_id).drop("wave")


def deliver_to_folder(spark: SparkSession, output_dir: str, sent_dir: str) -> DataFrame:
    """Deliver pending outbox messages to a folder and log them."""
    return deliver(spark, output_dir, make_folder_sender(spark, sent_dir))


def notification_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = AWARD_YEAR,
    run_date: date = RUN_DATE,
    sender: Sender | None = None,
    ledger_year: int = LEDGER_YEAR,
    home_weeks: int = HOME_SITE_WEEKS,
) -> DataFrame:
    """Queue and deliver the digests, awards and summaries for a run date, and return the log.

    The first delivery sends a single batch; a second then resumes from the stored log, as it would
    after an interruption. Without a ``sender``, messages are written to the ``sent`` folder.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    sender = sender or make_folder_sender(spark, files.join(output_dir, "sent"))
    fact = store_fact(
        FactSources.read(spark, data_dir), output_dir, run_date, home_weeks
    )
    attendance = fact.attendance()
    leaders = SITE_LEADERS.read(spark, data_dir)
    queue_digests(attendance, leaders, output_dir, run_date, homes=fact.homes())
    grant_awards(attendance, data_dir, output_dir, year, run_date, ledger_year)
    deliver(spark, output_dir, sender, stop_after=1)
    log = deliver(spark, output_dir, sender)
    return log.select("region", "kind", "subject", "items", "message")
