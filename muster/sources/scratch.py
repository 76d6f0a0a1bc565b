"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from muster.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="muster-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = files.join(get_checkpoint_dir(spark), f"muster-{uuid.uuid4().hex}")
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = files.resolve_hadoop_path(spark, folder)
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and lets
    the optimizer choose join strategies from the table's actual size.
    """
    spark = df.sparkSession
    location = files.join(folder or create_scratch_folder(spark), uuid.uuid4().hex)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
