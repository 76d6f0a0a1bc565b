"""Tests for model accuracy on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from muster import definitions, queries
from muster.models.lapse_risk import build_examples
from muster.sources.store import read_published
from muster.sources.tables import ROSTER
from tests.rows import day, make_post, make_report
from tests.support import run_sql, to_sorted_tuples, write_tables

POSTS_SQL = f"({definitions.build_statement('roster_posts')})"


def read_quality_metrics(spark, out, model_name):
    return read_published(spark, out, f"quality/{model_name}")


def test_lapse_risk_predicts_lapsed_members(spark, large_dir, out):
    outcomes_sql = """SELECT region, user_id,
                      count(DISTINCT bd_date) FILTER (bd_date <= DATE '2022-12-04') AS days,
                      max(bd_date) <= DATE '2022-12-04'
               FROM bd_attendance
               WHERE user_id IS NOT NULL AND bd_date BETWEEN DATE '2022-11-07' AND DATE '2022-12-18'
               GROUP BY ALL HAVING days > 0"""
    outcomes = to_sorted_tuples(run_sql(large_dir, outcomes_sql))
    predictions = to_sorted_tuples(queries.lapse_risk_model(spark, large_dir, out))
    assert [row[:3] for row in predictions] == [row[:3] for row in outcomes]
    risk = np.array([row[3] for row in predictions])
    lapsed = np.array([row[3] for row in outcomes])
    auc = (np.sign(risk[lapsed][:, None] - risk[~lapsed]).mean() + 1) / 2
    assert auc >= 0.70 and abs(risk.mean() - lapsed.mean()) <= 0.12
    assert read_quality_metrics(
        spark, out, "lapse_risk"
    ).first().roc_auc == pytest.approx(auc, abs=0.005)


def test_lapse_risk_trains_on_all_earlier_cutoffs(spark, tmp_path):
    posts = [
        make_post("ann", workout_date) for workout_date in ("2021-01-01", "2021-01-08")
    ]
    roster_df = ROSTER.read(spark, write_tables(tmp_path, bd_attendance=posts))
    examples_df = build_examples(roster_df, day("2022-12-04")).select(
        "step", "active_days", "missed"
    )
    assert to_sorted_tuples(examples_df) == [(48, 1, 1.0), (49, 2, 1.0), (50, 1, 0.0)]


def test_turnout_forecast_beats_mean_baseline(spark, large_dir, out):
    source_sql = "beatdown_info WHERE starts_with(region, 'club_') AND ao IS NOT NULL AND bd_date"
    ((mean,),) = to_sorted_tuples(
        run_sql(large_dir, f"SELECT avg(pax_count) FROM {source_sql} <= '2022-11-06'")
    )
    holdout_sql = f"""SELECT region, ao, bd_date, avg(pax_count)
               FROM {source_sql} BETWEEN '2022-11-07' AND '2022-12-31' GROUP BY ALL"""
    forecasts = to_sorted_tuples(queries.turnout_forecast(spark, large_dir, out))
    assert [row[:4] for row in forecasts] == to_sorted_tuples(
        run_sql(large_dir, holdout_sql)
    )
    actual, forecast = np.array([row[3:] for row in forecasts if row[3] is not None]).T
    errors = abs(actual - forecast).mean(), abs(actual - mean).mean()
    assert errors[0] <= 0.92 * errors[1]
    assert tuple(read_quality_metrics(spark, out, "turnout").first()) == pytest.approx(
        (len(actual), *errors)
    )


def test_turnout_forecast_falls_back_for_unseen_sites_and_regions(spark, tmp_path):
    def make_workout(region, site, workout_date, count):
        return {
            "region": region,
            "ao": site,
            "bd_date": date.fromisoformat(workout_date),
            "pax_count": count,
        }

    train_rows = [
        make_workout("club_a", "ao-1", "2022-11-01", 4),
        make_workout("club_b", "ao-2", "2022-11-01", 36),
    ]
    site_keys = [("club_a", "ao-1"), ("club_a", "ao-new"), ("club_new", "ao-new")]
    holdout_rows = [
        make_workout(*site_key, "2022-11-08", 999) for site_key in site_keys
    ]
    data_dir = write_tables(tmp_path, beatdown_info=train_rows * 50 + holdout_rows)
    forecasts = [
        row[-1] for row in to_sorted_tuples(queries.turnout_forecast(spark, data_dir))
    ]
    assert forecasts == pytest.approx([4, 4, 12], rel=0.05)


def test_report_categories_are_learned_from_body_text(spark, large_dir, out):
    rows = to_sorted_tuples(queries.report_category_model(spark, large_dir, out))
    holdout_sql = "SELECT backblast_id FROM backblasts WHERE posted_at >= '2022-10-01'"
    assert [row[:1] for row in rows] == to_sorted_tuples(
        run_sql(large_dir, holdout_sql)
    )
    true_positives = Counter(
        label for _, label, predicted, _ in rows if label == predicted
    )
    occurrences = Counter(category for row in rows for category in row[1:3])
    f1_scores = {
        category: 2 * true_positives[category] / occurrences[category]
        for category in occurrences
    }
    assert len(f1_scores) == 5 and np.mean(list(f1_scores.values())) >= 0.75
    metrics_df = read_quality_metrics(spark, out, "report_category").select(
        "category", "f1"
    )
    assert dict(to_sorted_tuples(metrics_df)) == pytest.approx(f1_scores)


def test_report_categories_ignore_title_and_channel(spark, tmp_path):
    train_rows = [
        ("Forge\nheavy blocks", "ao-hill"),
        ("Morning\neasy laps", "ao-hill"),
    ] * 20
    holdout_rows = [
        ("Forge\neasy laps", "qsource"),
        ("Morning\neasy laps", None),
        ("x\nheavy blocks", None),
    ]
    holdout_rows += [(None, None), ("Forge", "ao-forge")]
    reports = [
        make_report(-n, None, *row, at="2022-09-30T23:59")
        for n, row in enumerate(train_rows, 1)
    ]
    reports += [
        make_report(n, "2022-10-01", *row) for n, row in enumerate(holdout_rows)
    ]
    rows = to_sorted_tuples(
        queries.report_category_model(spark, write_tables(tmp_path, backblasts=reports))
    )
    assert [row[1] for row in rows] == ["qsource", "plain", "plain", "plain", "forge"]
    assert [row[2] for row in rows[:3]] == ["plain", "plain", "forge"]
    assert rows[0][2:] == rows[1][2:] and rows[3][2:] == rows[4][2:]
    assert all(0 <= row[3] <= 1 for row in rows)


def test_segments_have_low_within_cluster_variance(spark, large_dir, out):
    weekday_shares_sql = ", ".join(
        f"avg((isodow(bd_date) = {day})::INT)" for day in range(1, 8)
    )
    features_sql = f"""SELECT region, member_id, count(*), avg(lead_flag::INT), {weekday_shares_sql} FROM {POSTS_SQL}
                WHERE year(bd_date) = 2022 GROUP BY ALL HAVING count(*) >= 5"""
    expected = to_sorted_tuples(run_sql(large_dir, features_sql))
    members = to_sorted_tuples(queries.member_segments(spark, large_dir, out))
    assert [row[:4] for row in members] == [row[:4] for row in expected]
    features = np.array([row[3:] for row in expected])
    segments = np.array([row[4] for row in members])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= 0.65 * total_sum_of_squares
    sizes_df = read_published(spark, out, "models/segments").select(
        "segment", "members"
    )
    assert dict(to_sorted_tuples(sizes_df)) == Counter(segments.tolist())


def validate_suggestions(spark, data_dir, out):
    """Validate suggestions and return suggested members per site and active members per region."""
    recent_sql = f"""SELECT DISTINCT region, site_id, member_id FROM {POSTS_SQL}
                 WHERE bd_date BETWEEN '2022-09-12' AND '2022-11-06'"""
    active, suggestions = defaultdict(set), {}
    for region, site, member in to_sorted_tuples(run_sql(data_dir, recent_sql)):
        active[region].add(member)
        suggestions[region, site] = []
    for region, site, *entry in to_sorted_tuples(
        queries.leader_suggestions(spark, data_dir, out)
    ):
        suggestions[region, site].append(entry)
    for (region, _), entries in suggestions.items():
        ranks, members, scores = zip(*entries)
        assert ranks == (1, 2, 3)[: len(active[region])]
        assert len(set(members) & active[region]) == len(ranks)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
    return {
        site: {entry[1] for entry in entries} for site, entries in suggestions.items()
    }, active


def test_leader_suggestions_beat_random_baseline(spark, large_dir, out):
    suggested, active = validate_suggestions(spark, large_dir, out)
    actual_leaders_sql = f"""SELECT DISTINCT region, site_id, member_id FROM {POSTS_SQL}
              WHERE lead_flag AND bd_date BETWEEN '2022-11-07' AND '2022-12-31'"""
    hits = baseline_hits = 0
    for region, site, member in to_sorted_tuples(
        run_sql(large_dir, actual_leaders_sql)
    ):
        if (region, site) in suggested and member in active[region]:
            hits += member in suggested[region, site]
            baseline_hits += len(suggested[region, site]) / len(active[region])
    assert hits >= 3 * baseline_hits
    metrics = read_quality_metrics(spark, out, "leader_suggestions").first()
    assert tuple(metrics) == pytest.approx((hits, baseline_hits))


def test_low_activity_sites_and_small_regions_get_full_suggestion_lists(
    spark, tmp_path, out
):
    roster = [
        make_post(member, "2022-10-01", site) for member, site in zip("abcd", "xxxy")
    ]
    roster += [
        make_post("gone", "2022-01-01", "y", "gone"),
        make_post("e", "2022-10-01", region="club_b"),
    ]
    suggested, _ = validate_suggestions(
        spark, write_tables(tmp_path, bd_attendance=roster), out
    )
    assert sorted(map(len, suggested.values())) == [1, 3, 3]


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (queries.lapse_risk_model, "2022-12-04"),
        (queries.leader_suggestions, "2022-11-06"),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_scores(
    spark, messy_dir, tmp_path, job, cutoff
):
    train_rows = run_sql(
        messy_dir, f"FROM bd_attendance WHERE bd_date <= '{cutoff}'"
    ).to_pylist()
    expected = to_sorted_tuples(
        job(spark, write_tables(tmp_path, bd_attendance=train_rows))
    )
    assert expected and to_sorted_tuples(job(spark, messy_dir)) == expected


@pytest.mark.parametrize("weeks_apart", [1, 7])
def test_models_handle_single_member(spark, tmp_path, weeks_apart):
    """With one member, all training examples share a label and there is one point to cluster."""
    days = [date(2022, 12, 1) - timedelta(weeks=weeks_apart * n) for n in range(6)]
    data_dir = write_tables(
        tmp_path, bd_attendance=[make_post("ann", str(day)) for day in days]
    )
    assert 0 <= queries.lapse_risk_model(spark, data_dir).first().risk <= 1
    assert queries.member_segments(spark, data_dir).first().segment == 0


@pytest.mark.parametrize(
    ("text", "kind"), [("QSource\nnotes", "qsource"), (None, "plain")]
)
def test_single_training_category_is_always_predicted(spark, tmp_path, text, kind):
    reports = [
        make_report(1, "2022-01-01", text),
        make_report(2, "2022-12-01", "Morning\nlaps"),
    ]
    data_dir = write_tables(tmp_path, backblasts=reports)
    prediction = queries.report_category_model(spark, data_dir).first()
    assert prediction.predicted == kind and 0 <= prediction.confidence <= 1
