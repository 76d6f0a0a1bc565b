"""Tests comparing iterative queries with pure-Python reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from muster import queries
from tests.rows import REGION, account, make_post
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_tables


def compute_reference_pagerank(data_dir):
    edges_sql = """SELECT DISTINCT region, user_id, q_user_id, ao_id, bd_date FROM bd_attendance
               WHERE user_id != q_user_id AND ao_id IS NOT NULL AND bd_date IS NOT NULL"""
    edges_by_region = defaultdict(list)
    for region, member, leader, *_ in to_sorted_tuples(run_sql(data_dir, edges_sql)):
        edges_by_region[region].append((member, leader))
    for region, edges in edges_by_region.items():
        members = sorted({member for edge in edges for member in edge})
        out_degree = Counter(member for member, _ in edges)
        scores = dict.fromkeys(members, 1 / len(members))
        for _ in range(20):
            dangling_mass = sum(
                scores[member] for member in members if not out_degree[member]
            )
            contribs = dict.fromkeys(members, dangling_mass / len(members))
            for member, leader in edges:
                contribs[leader] += scores[member] / out_degree[member]
            scores = {
                member: 0.15 / len(members) + 0.85 * contribs[member]
                for member in members
            }
        yield from ((region, member, scores[member]) for member in members)


def test_influence_matches_reference_pagerank(spark, messy_dir):
    scores = to_sorted_tuples(queries.leader_influence_rank(spark, messy_dir))
    assert_same_rows(scores, list(compute_reference_pagerank(messy_dir)))


def test_influence_with_and_without_dangling_nodes(spark, tmp_path):
    cycle_posts = [
        make_post(a, "2022-01-03", leader=b, region="club_b")
        for a, b in ("ab", "bc", "ca", "ac")
    ]
    dangling_posts = [
        make_post(a, "2022-01-03", leader=b)
        for a, b in ("ax", "ay", "ba", "bx", "bx", "xx")
    ]
    data_dir = write_tables(tmp_path, bd_attendance=cycle_posts + dangling_posts)
    scores = to_sorted_tuples(queries.leader_influence_rank(spark, data_dir))
    assert_same_rows(scores, list(compute_reference_pagerank(data_dir)))


def test_site_weekday_factors_match_reference(spark, messy_dir):
    workouts_sql = """SELECT region, ao AS site, dayname(bd_date) AS weekday, pax_count
                 FROM beatdown_info
                 WHERE starts_with(region, 'club_') AND starts_with(ao, 'ao') AND pax_count > 0
                   AND year(bd_date) IN (2020, 2021)"""
    rows = run_sql(messy_dir, workouts_sql).to_pylist()
    factors = {}
    for dim, other_dim in [("site", "weekday"), ("weekday", "site")] * 20:
        headcounts, weights = Counter(), Counter()
        for row in rows:
            key = row["region"], dim, row[dim]
            headcounts[key] += row["pax_count"]
            weights[key] += factors.get((row["region"], other_dim, row[other_dim]), 1)
        factors |= {key: headcounts[key] / weights[key] for key in headcounts}
    expected = sorted((*key, factor) for key, factor in factors.items())
    assert_same_rows(
        to_sorted_tuples(queries.site_weekday_factors(spark, messy_dir)), expected
    )


def test_large_group_with_identical_workouts_forms_one_circle(spark, tmp_path):
    group_size = 20_000
    days = [str(date(2022, 1, 1) + timedelta(days=n)) for n in range(16)]
    roster = [
        make_post(f"m{n:05d}", day) for n in range(group_size) for day in days[:5]
    ]
    roster += [make_post("fifteen", day) for day in days[:15]] + [
        make_post("four", day) for day in days[:4]
    ]
    roster += [
        make_post("sixteen", day, "hill" if day in days[:5] else "lake") for day in days
    ]
    circles_df = queries.workout_circles(
        spark, write_tables(tmp_path, bd_attendance=roster)
    )
    assert to_sorted_tuples(
        circles_df.groupBy("circle_id", "circle_size", "companions").count()
    ) == [
        ("fifteen", group_size + 1, group_size, group_size + 1),
        ("four", 1, 0, 1),
        ("sixteen", 1, 0, 1),
    ]


def test_accounts_are_linked_transitively_by_email_and_name(spark, tmp_path):
    # Synthetic addresses. Consecutive accounts alternate between sharing an email and both names.
    linked_accounts = [
        account(
            f"u{n:02d}",
            email=f"{n // 2}@example.org",
            real_name=f"P{(n + 1) // 2}",
            display_name="X",
        )
        for n in range(40)
    ]
    unlinked_accounts = [
        account("v1", email="", real_name="P1", display_name="(Metro)"),
        account("v2", email=" ", real_name="P1", display_name="(Metro)"),
        {"id": "v3", "region": REGION},
    ]
    data_dir = write_tables(tmp_path, member_list=linked_accounts + unlinked_accounts)
    clusters_df = queries.member_identity_clusters(spark, data_dir)
    assert to_sorted_tuples(clusters_df.select("person_id", "accounts").distinct()) == [
        ("u00", 40),
        ("v1", 1),
        ("v2", 1),
        ("v3", 1),
    ]
