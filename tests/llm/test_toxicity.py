"""Test the toxicity model's holdout accuracy. The toxic texts are synthetic test data."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from muster.llm import queries
from muster.llm.corpus import DOCUMENTS, LABELS
from muster.llm.factorization import FactorizationMachine, SparseRows
from muster.llm.toxicity import ToxicityModel, ToxicityTrainer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df, get_initial_plan, to_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_prediction_and_gradient_match_reference():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(rng.random(4), rng.normal(size=(3, 5)))
    features = SparseRows(np.array([0, 2, 3, 1]), np.array([0, 3, 3, 4]))
    labels = np.array([1, 0, 1])
    scaled = model.parameters[:, :4] * model.values
    interactions = sum(
        scaled[1:, a] @ scaled[1:, b] for a, b in [(0, 2), (0, 3), (2, 3)]
    )
    log_odds = model.parameters[0, 4] + scaled[0, [0, 2, 3]].sum() + interactions
    assert model.probabilities(features)[0] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )

    def loss(delta):
        probabilities = replace(
            model, parameters=model.parameters + delta
        ).probabilities(features)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(15).reshape(15, 3, 5)
    ]
    assert model.gradient(features, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_feature_interactions_that_a_linear_model_cannot(spark):
    """Labels follow an XOR pattern: each word is toxic for one group but not for the other."""
    rng = random.Random(2)
    samples = [(rng.randrange(2), rng.randrange(2)) for _ in range(3000)]
    texts = [
        f"{['martians', 'rats'][group]} {generate_text(rng, 15)} are {['vermin', 'alien'][word]}"
        for group, word in samples
    ]
    labels = [int(group == word) for group, word in samples]
    documents_df = documents(spark, texts)
    labels_df = make_df(spark, list(enumerate(labels[:2400])), LABEL_SCHEMA)

    def holdout_accuracy(factors):
        model = ToxicityTrainer(factors=factors, group_size=1200).fit(
            documents_df, labels_df
        )
        scores = np.array(collect_by_doc_id(model.score(documents_df), "toxicity"))
        return np.mean((scores >= 0.7)[2400:] == labels[2400:])

    assert holdout_accuracy(factors=4) > 0.95 and holdout_accuracy(factors=0) < 0.6


def test_handles_edge_case_documents_and_labels(spark, out):
    rng = random.Random(3)
    texts = [f"{generate_text(rng, 20)} {'NITWIT!' * (n % 5 == 0)}" for n in range(300)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] * 2
    label_rows += [(None, 1), (1, None), (2, 7), (999, 1)]
    documents_df = documents(spark, texts)
    labels_df = make_df(spark, label_rows, LABEL_SCHEMA)
    ToxicityTrainer().fit(
        with_colliding_columns(documents_df, "toxic"), labels_df
    ).save(spark, out)
    model = ToxicityModel.load(spark, out)
    long_text = generate_text(rng, 300_000)
    edge_cases_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, f"{long_text} nitwit"],
        [None, 1, 1, *range(3, 11)],
    )
    filtered_df = model.reject(with_colliding_columns(edge_cases_df, "toxicity"))
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        edge_cases_df.select("doc_id").limit(10)
    )
    assert_colliding_columns_preserved(filtered_df)
    assert "Exchange" not in get_initial_plan(filtered_df)

    for degenerate_labels_df in (labels_df.limit(0), labels_df.filter("toxic = 0")):
        assert (
            ToxicityTrainer()
            .fit(documents_df, degenerate_labels_df)
            .reject(documents_df)
            .count()
            == 300
        )
    assert (
        ToxicityTrainer()
        .fit(documents_df.limit(0), labels_df)
        .score(documents_df.limit(0))
        .isEmpty()
    )


def test_holdout_accuracy_on_sample_data(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        LABELS.read(spark, large_dir), "doc_id"
    )
    positive_rates = dict(
        to_sorted_tuples(scored_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.005


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, out):
    flipped_label = expr(f"if({queries.HOLDOUT_FILTER}, 1 - toxic, toxic)")
    LABELS.write(LABELS.read(spark, sample_dir).withColumn("toxic", flipped_label), out)
    DOCUMENTS.write(DOCUMENTS.read(spark, sample_dir).repartition(3), out)
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, data_dir) for data_dir in (sample_dir, out)
    )
    assert to_sorted_tuples(baseline_df) == to_sorted_tuples(flipped_df)
