"""Replay historical data through a streaming job to see what it would have produced."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from muster.functions.dates import timestamp_ntz_literal
from muster.sources import files
from muster.sources.scratch import create_scratch_folder, temporary_folder
from muster.sources.tables import Source


def replay(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[Source],
    start_job: Callable[..., StreamingQuery],
    batches: int,
) -> str:
    """Replay all rows of ``sources`` through a job and return its scratch output folder.

    Rows are split into ``batches`` equal arrival-time intervals. After each interval is copied to
    the feed folders, ``start_job(*feed_dirs, output_dir)`` resumes and catches up like a scheduled
    run. The job must process each interval as one micro-batch, because its files are unordered.
    """
    output_dir = create_scratch_folder(spark)
    source_dfs = [source.read_raw(spark, data_dir) for source in sources]
    boundaries = _cuts(source_dfs[0], sources[0].arrival, batches)
    with temporary_folder(spark) as feed_root:
        feed_dirs = [files.join(feed_root, source.name) for source in sources]
        for start_ts, end_ts in zip([None, *boundaries], [*boundaries, None]):
            for source, df, feed_dir in zip(sources, source_dfs, feed_dirs):
                _filter_by_arrival_time(
                    df, source.arrival, start_ts, end_ts
                ).write.mode("append").parquet(feed_dir)
            start_job(*feed_dirs, output_dir).awaitTermination()
    return output_dir


def _cuts(df: DataFrame, arrival_col: str, batches: int) -> list[datetime]:
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    return (
        [min_ts + (max_ts - min_ts) * step / batches for step in range(1, batches)]
        if min_ts
        else []
    )


def _filter_by_arrival_time(
    df: DataFrame, arrival_col: str, start_ts: datetime | None, end_ts: datetime | None
) -> DataFrame:
    if start_ts:
        df = df.filter(col(arrival_col) >= timestamp_ntz_literal(start_ts))
    return df.filter(col(arrival_col) < timestamp_ntz_literal(end_ts)) if end_ts else df
