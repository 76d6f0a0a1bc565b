"""Logistic regression on recent attendance, predicting which active members miss the next two weeks."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from muster.functions.dates import in_period
from muster.keys import MEMBER_KEY
from muster.models.storage import publish_metrics, save_model
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.operators.partitioning import NARROW_TASK_FILE_BYTES, repartition_by_size
from muster.settings import Period
from muster.sources.scratch import materialize, create_scratch_folder
from muster.sources.store import publish
from muster.sources.tables import ROSTER

CUTOFF = date(2022, 12, 4)

_MODEL_NAME = "lapse_risk"
_ACTIVE_DAYS = 28
_HORIZON_DAYS = 14
_LOOKBACK_DAYS = (7, 14, 28, 56, 112)


def build_examples(roster: DataFrame, cutoff: date) -> DataFrame:
    """Build a row per active member at ``cutoff`` (``step`` 0) and at each earlier two-week step.

    Only rows up to ``cutoff`` are read, so the ``missed`` label is only valid from step 1 onwards.
    """
    max_lookback = max(_LOOKBACK_DAYS)
    # Each day feeds the previous cutoff's label, and the features of later cutoffs within lookback.
    steps_sql = f"sequence((ago - {max_lookback}) DIV {_HORIZON_DAYS}, ago DIV {_HORIZON_DAYS} + 1)"
    history = roster.filter((col("bd_date") <= cutoff) & isnotnull("member_id"))
    member_days = (
        repartition_by_size(history, MEMBER_KEY, NARROW_TASK_FILE_BYTES)
        .selectExpr(*MEMBER_KEY, f"datediff(DATE '{cutoff}', bd_date) AS ago")
        .distinct()
        .selectExpr("*", f"explode({steps_sql}) AS step")
        .selectExpr("*", f"ago - step * {_HORIZON_DAYS} AS age")
        .filter(f"step >= 0 AND age < {max_lookback}")
    )
    feature_exprs = [
        *(f"count_if(age BETWEEN 0 AND {lookback - 1})" for lookback in _LOOKBACK_DAYS),
        "min(age) FILTER (WHERE age >= 0)",
        "max(age)",
    ]
    return summarize(
        member_days,
        [*MEMBER_KEY, "step"],
        active_days=f"int(count_if(age BETWEEN 0 AND {_ACTIVE_DAYS - 1}))",
        signals=f"array({', '.join(f'log1p({expr})' for expr in feature_exprs)})",
        missed="double(min(age) >= 0)",
    ).filter("active_days > 0")


def score_members(roster: DataFrame, output_dir: str, cutoff: date) -> DataFrame:
    """Train on the earlier cutoffs and predict ``risk`` for the members active at ``cutoff``.

    If there are no training examples, every risk defaults to 0.5.
    """
    examples = materialize(build_examples(roster, cutoff))
    examples = examples.withColumn("features", array_to_vector("signals"))
    train_df = examples.filter("step > 0")
    scoring_df = examples.filter("step = 0")
    if train_df.isEmpty():
        return scoring_df.selectExpr(*MEMBER_KEY, "active_days", "0.5D AS risk")
    estimator = LogisticRegression(
        labelCol="missed", family="binomial", regParam=0.001, maxIter=30
    )
    model = save_model(
        roster.sparkSession, estimator.fit(train_df), output_dir, _MODEL_NAME
    )
    risk = F.round(vector_to_array("probability")[1], 6)
    return model.transform(scoring_df).select(
        *MEMBER_KEY, "active_days", risk.alias("risk")
    )


def evaluate_risks(risks: DataFrame, roster: DataFrame, cutoff: date) -> DataFrame:
    """Return one row of metrics for the two-week holdout: mean risk, lapse rate and ROC AUC."""
    holdout = Period(cutoff + timedelta(days=1), cutoff + timedelta(days=_HORIZON_DAYS))
    attendees = (
        roster.filter(in_period(holdout))
        .selectExpr(*MEMBER_KEY, "0D AS missed")
        .distinct()
    )
    outcomes = skew_join(risks, attendees, MEMBER_KEY).fillna({"missed": 1.0})
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="missed"
    )
    return summarize(
        outcomes,
        [],
        members="count(*)",
        mean_risk="avg(risk)",
        missed_share="avg(missed)",
        roc_auc=when(F.min("missed") < F.max("missed"), evaluator.evaluate(outcomes)),
    )


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the probability that each member active in the last four weeks misses the next two."""
    output_dir = output_dir or create_scratch_folder(spark)
    roster = ROSTER.read(spark, data_dir)
    risks = publish(score_members(roster, output_dir, cutoff), output_dir, _MODEL_NAME)
    publish_metrics(evaluate_risks(risks, roster, cutoff), output_dir, _MODEL_NAME)
    return risks
