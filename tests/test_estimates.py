"""Tests comparing sketch-based estimates with exact results."""

import pytest

from muster import queries
from muster.plans.regions.estimates import merge_monthly_sketches
from muster.sources.store import read_published
from tests.rows import make_post
from tests.support import run_sql, to_sorted_tuples, write_tables

POSTS_SQL = "(FROM bd_attendance WHERE user_id IS NOT NULL AND bd_date IS NOT NULL)"


@pytest.fixture(params=["messy_dir", "large_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact):
    """Assert that rows match, allowing the last column an error of 5% or 2, whichever is larger."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*key, expected) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - expected) <= max(
            0.05 * expected, 2
        ), key


def test_unique_posters(spark, data):
    exact_sql = f"""SELECT scope, period, count(*), count(DISTINCT user_id)
                FROM {POSTS_SQL}, unnest([region, 'ALL']) s(scope),
                     unnest([strftime(bd_date, '%Y-%m'), strftime(bd_date, '%Y'), 'ALL']) p(period)
                GROUP BY ALL"""
    assert_close(
        to_sorted_tuples(queries.approx_unique_posters(spark, data)),
        to_sorted_tuples(run_sql(data, exact_sql)),
    )


def test_stored_sketches_are_small_and_reproduce_estimates(spark, tmp_path, out):
    roster = [make_post(f"m{n}", "2022-03-01") for n in range(100_000)] + [
        make_post("", "2022-04-01")
    ]
    data_dir = write_tables(tmp_path, bd_attendance=roster)
    estimates = to_sorted_tuples(queries.approx_unique_posters(spark, data_dir, out))
    sketches_df = read_published(spark, out, "poster_sketches")
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    assert ("ALL", "2022-04", 1, 1) in estimates
    assert_close(to_sorted_tuples(merge_monthly_sketches(sketches_df)), estimates)


def test_rolling_active_members(spark, data):
    exact_sql = f"""WITH weeks AS (SELECT DISTINCT region, user_id,
                                      date_trunc('week', bd_date)::DATE AS monday FROM {POSTS_SQL})
                SELECT w.region, w.monday, count(DISTINCT p.monday), count(DISTINCT user_id)
                FROM (SELECT DISTINCT region, monday FROM weeks) w
                JOIN weeks p ON p.region = w.region AND p.monday BETWEEN w.monday - 49 AND w.monday
                GROUP BY ALL"""
    assert_close(
        to_sorted_tuples(queries.approx_rolling_active(spark, data)),
        to_sorted_tuples(run_sql(data, exact_sql)),
    )


def test_turnout_quantiles(spark, data):
    exact_sql = """SELECT scope, year(bd_date), list(pax_count ORDER BY pax_count)
               FROM beatdown_info, unnest([region, 'ALL']) s(scope)
               WHERE starts_with(region, 'club_') AND bd_date IS NOT NULL AND pax_count IS NOT NULL
               GROUP BY ALL"""
    estimated = to_sorted_tuples(queries.approx_turnout_quantiles(spark, data))
    for row, (scope, year, counts) in zip(
        estimated, to_sorted_tuples(run_sql(data, exact_sql)), strict=True
    ):
        n, quantiles = len(counts), list(row[4:])
        assert row[:4] == (scope, year, n, counts[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, quantile in zip((0.25, 0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, count in enumerate(counts, 1) if count == quantile]
            assert any(abs(rank - probability * n) <= n / 100 + 1 for rank in ranks)
