"""Storage for models and their evaluation metrics."""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from muster.sources import files
from muster.sources.store import next_folder, publish


def save_model(spark: SparkSession, model: Model, output_dir: str, name: str) -> Model:
    """Save ``model`` as the next version of ``name`` and return the reloaded model."""
    version_dir = next_folder(spark, files.join(output_dir, "models", name))
    model.write().save(version_dir)
    return type(model).load(version_dir)


def publish_metrics(metrics: DataFrame, output_dir: str, name: str) -> None:
    publish(metrics, output_dir, f"quality/{name}")
