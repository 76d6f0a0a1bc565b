"""Classify workouts by report text, for when the title and channel do not identify a category."""

from datetime import date, datetime, time

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from muster.functions.dates import timestamp_ntz_literal
from muster.functions.reports import extract_body
from muster.models.storage import publish_metrics, save_model
from muster.operators.grouping import summarize
from muster.plans.fact.reports import with_parsed_text
from muster.sources.scratch import materialize, create_scratch_folder
from muster.sources.store import publish
from muster.sources.tables import REPORTS

CUTOFF = date(2022, 9, 30)
# In priority order: if the rules match several categories, the first is used.
CATEGORIES = ["qsource", "ruck", "blackops", "forge", "plain"]

_MODEL_NAME = "report_category"
# Words are hashed into this many features, so the model's size does not depend on the vocabulary.
_NUM_FEATURES = 1 << 14


def label_reports(reports: DataFrame) -> DataFrame:
    """Return each report's ``rule_category``, its index as ``label``, and the body's ``words``."""
    when_clauses = " ".join(
        f"WHEN {category}_flag THEN '{category}'" for category in CATEGORIES[:-1]
    )
    # Strip user and channel mentions, which do not generalize to other regions' reports.
    clean_body = lower(
        regexp_replace(extract_body("report_text"), "<[@#][^<>]*+>", " ")
    )
    return (
        with_parsed_text(reports)
        .withColumn(
            "words", array_distinct(regexp_extract_all(clean_body, lit(r"\p{L}+"), 0))
        )
        .withColumn(
            "rule_category", expr(f"CASE {when_clauses} ELSE '{CATEGORIES[-1]}' END")
        )
        .withColumn("label", array_position(lit(CATEGORIES), col("rule_category")) - 1)
        .select("backblast_id", "posted_at", "rule_category", "label", "words")
    )


def predict_categories(
    train_df: DataFrame, scoring_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train on labelled ``train_df`` and add ``predicted`` and ``confidence`` to ``scoring_df``.

    If there is no training data, every report defaults to ``plain`` with zero confidence.
    """
    if train_df.isEmpty():
        return scoring_df.withColumns(
            {"predicted": lit(CATEGORIES[-1]), "confidence": lit(0.0)}
        )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            LogisticRegression(family="multinomial", regParam=0.001, maxIter=20),
        ]
    )
    model = save_model(
        train_df.sparkSession, pipeline.fit(train_df), output_dir, _MODEL_NAME
    )
    return model.transform(scoring_df).withColumns(
        {
            "predicted": get(lit(CATEGORIES), col("prediction").cast("int")),
            "confidence": F.round(array_max(vector_to_array("probability")), 6),
        }
    )


def evaluate_categories(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per category against the rule-based labels."""
    one_vs_rest = predictions.withColumn(
        "category", explode(lit(CATEGORIES))
    ).selectExpr(
        "category",
        "rule_category = category AS is_it",
        "predicted = category AS said_so",
    )
    true_positives_sql = "count_if(is_it AND said_so)"
    return summarize(
        one_vs_rest,
        ["category"],
        reports="count_if(is_it)",
        precision=f"try_divide({true_positives_sql}, count_if(said_so))",
        recall=f"try_divide({true_positives_sql}, count_if(is_it))",
        f1=f"try_divide(2 * {true_positives_sql}, count_if(is_it) + count_if(said_so))",
    )


def report_category_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return the predicted and rule-based category of each report posted after ``cutoff``."""
    output_dir = output_dir or create_scratch_folder(spark)
    reports = materialize(label_reports(REPORTS.read(spark, data_dir)))
    is_train = col("posted_at") <= timestamp_ntz_literal(
        datetime.combine(cutoff, time.max)
    )
    predictions = predict_categories(
        reports.filter(is_train), reports.filter(~is_train), output_dir
    )
    output_df = predictions.select(
        "backblast_id", "rule_category", "predicted", "confidence"
    )
    result = publish(output_df, output_dir, _MODEL_NAME)
    publish_metrics(evaluate_categories(result), output_dir, _MODEL_NAME)
    return result
