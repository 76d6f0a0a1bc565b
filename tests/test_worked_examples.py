"""Tests for business rule edge cases, using small club datasets with hand-calculated results."""

from datetime import date, timedelta
from itertools import cycle

import pytest

from muster import queries
from muster.jobs.awards import ledger_table
from muster.settings import Period
from tests.rows import (
    REGION,
    account,
    channels,
    day,
    make_post,
    make_report,
    make_report_text,
)
from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    stopping_at_write,
    to_sorted_tuples,
    write_tables,
)

SITES = ["hill", "lake", "park", "dam", "mill", "quay", "wood", "forge"]
MONDAY = date(2022, 1, 3)


def write_club_data(data_dir, visits, **tables):
    """Write source tables with one report per ``(member, date, channel, led)`` visit."""
    reports = [
        make_report(
            report_id,
            str(bd_date),
            make_report_text(member) if led else make_report_text("ghost", member),
            site,
        )
        for report_id, (member, bd_date, site, led) in enumerate(visits)
    ]
    members = [account(name) for name in sorted({member for member, *_ in visits})]
    return write_tables(
        data_dir,
        backblasts=reports,
        member_list=members,
        channel_list=channels(*SITES),
        **tables,
    )


def make_visits(
    member, times, start_date=MONDAY, every=1, sites=("ao-hill",), led=False
):
    dates = (start_date + timedelta(n * every) for n in range(times))
    return [(member, bd_date, site, led) for bd_date, site in zip(dates, cycle(sites))]


# Award code -> (threshold, make_visits kwargs that make every visit count towards it).
RULES = {
    "the_priest": (25, dict(every=11, sites=["qsource"])),
    "the_monk": (4, dict(every=7, sites=["qsource"])),
    "leader_of_men": (4, dict(every=7, led=True)),
    "the_boss": (6, dict(every=5, led=True)),
    "be_the_hammer_not_the_nail": (6, dict(led=True)),
    "cadre": (7, dict(every=4, led=True, sites=[f"ao-{site}" for site in SITES[:7]])),
    "el_presidente": (20, dict(every=14, led=True)),
    "6_pack": (6, dict(sites=["ao-hill", "blackops"])),
    "el_quatro": (25, dict(every=9, sites=["ao-hill", "blackops"])),
    "golden_boy": (50, dict(every=5, sites=["ao-hill", "ao-lake"])),
    "centurion": (100, dict(every=3)),
    "karate_kid": (150, dict(every=2)),
    "crazy_person": (200, dict()),
    "holding_down_the_fort": (50, dict(every=7)),
    "fire_and_steel": (20, dict(every=7, sites=["ao-forge"])),
}


def test_every_rule_at_its_threshold_and_just_below(spark, tmp_path):
    visits = [
        visit
        for code, (threshold, visit_kwargs) in RULES.items()
        for prefix, num_visits in (("at", threshold), ("below", threshold - 1))
        for visit in [
            *make_visits(f"{prefix}-{code}", num_visits, **visit_kwargs),
            *make_visits(f"{prefix}-{code}", 1, date(2021, 12, 31), **visit_kwargs),
            (f"{prefix}-{code}", MONDAY, "rucking", True),
            (f"{prefix}-{code}", MONDAY, "2nd-f", True),
        ]
    ]
    data_dir = write_club_data(tmp_path, visits)
    target_rule_filter = "substring_index(member_id, '-', -1) = code"
    assert to_sorted_tuples(
        queries.automatic_achievements(spark, data_dir).filter(target_rule_filter)
    ) == sorted(
        (f"at-{code}", code, REGION, threshold, threshold)
        for code, (threshold, _) in RULES.items()
    )
    earned_dates_df = queries.achievement_earned_dates(spark, data_dir).filter(
        target_rule_filter
    )
    assert to_sorted_tuples(earned_dates_df.select("member_id", "earned_on")) == sorted(
        (
            f"at-{code}",
            MONDAY + timedelta((threshold - 1) * visit_kwargs.get("every", 1)),
        )
        for code, (threshold, visit_kwargs) in RULES.items()
    )


def test_profiles_handle_week_spanning_two_months(spark, tmp_path):
    visits = [
        ("ann", "2022-01-01", "ao-hill", False),
        ("ann", "2022-01-31", "ao-hill", True),
        ("ann", "2022-02-01", "ao-hill", False),
        ("ann", "2022-02-02", "ao-forge", True),
        ("ann", "2022-02-03", "ao-private", True),
        ("ann", "2022-02-04", "blackops", True),
        ("ann", "2022-02-05", "qsource", False),
        ("ann", "2022-12-31", "ao-lake", False),
    ]
    data_dir = write_club_data(tmp_path, visits)
    assert to_sorted_tuples(queries.member_week_profile(spark, data_dir)) == [
        ("ann", 2021, 52, 1, 0, 1, 0, 0, 1, 0),
        ("ann", 2022, 5, 3, 2, 2, 2, 1, 5, 1),
        ("ann", 2022, 52, 1, 0, 1, 0, 0, 1, 0),
    ]
    assert to_sorted_tuples(queries.member_month_profile(spark, data_dir)) == [
        ("ann", 1, 2, 1, 1, 1, 1, 0, 0),
        ("ann", 2, 2, 1, 2, 1, 2, 1, 1),
        ("ann", 12, 1, 0, 1, 0, 0, 0, 0),
    ]
    assert queries.member_year_profile(spark, data_dir).first().asDict() == dict(
        member_id="ann",
        region=REGION,
        member="Ann",
        posts_week_max=3,
        leads_week_max=2,
        sites_week_max=2,
        sites_led_week_max=2,
        all_posts_week_max=5,
        travel_bonus=1,
        qsource_weeks=1,
        posts_month_max=2,
        leads_month_max=1,
        sites_month_max=2,
        sites_led_month_max=1,
        places_led_month_max=2,
        qsource_posts_month_max=1,
        blackops_posts_month_max=1,
        posts_year=5,
        leads_year=2,
        forge_year=1,
        sites_year=3,
        sites_led_year=2,
        forge_sites_year=1,
        best_site_posts=3,
        qsource_year=1,
        blackops_year=1,
    )


def test_award_progress_uses_current_week_and_month(spark, tmp_path):
    march = date(2022, 3, 7)
    december = date(2022, 12, 12)
    visits = [
        *make_visits("ann", 5, march),
        *make_visits("ann", 9, december, every=3),
        *make_visits("bob", 6, march),
        *make_visits("bob", 2, december),
        *make_visits("cy", 4, march, led=True),
        *make_visits("cy", 1, date(2022, 12, 1), led=True),
    ]
    progress_df = queries.award_progress(
        spark, write_club_data(tmp_path, visits), run_date=day("2022-12-14")
    )
    assert to_sorted_tuples(progress_df.select("member_id", "code", "missing")) == [
        ("ann", "6_pack", 5),
        ("ann", "el_quatro", 19),
        ("ann", "holding_down_the_fort", 44),
        ("bob", "el_quatro", 17),
        ("bob", "holding_down_the_fort", 42),
        ("cy", "cadre", 6),
        ("cy", "el_presidente", 15),
        ("cy", "el_quatro", 20),
        ("cy", "holding_down_the_fort", 45),
        ("cy", "the_boss", 5),
    ]


@pytest.fixture(scope="module")
def repeat_winners(tmp_path_factory):
    """Ann earns an award each year in 2021-2023, Bob only in 2023. Both have a 2022 ledger entry."""
    member_years = [("ann", 2021), ("ann", 2022), ("ann", 2023), ("bob", 2023)]
    return write_club_data(
        tmp_path_factory.mktemp("winners"),
        [
            v
            for name, year in member_years
            for v in make_visits(name, 6, date.fromisocalendar(year, 10, 1))
        ],
        achievement_list=[{"list_pos": 1, "code": "6_pack"}],
        awarded_table=[
            {"pax_id": "ann", "6_pack_awarded": True},
            {"pax_id": "bob", "retired_awarded": True},
        ],
    )


def test_awards_reset_each_year(spark, repeat_winners, out):
    awards_df = queries.awards_run(spark, repeat_winners, out, year=2023)
    assert to_sorted_tuples(awards_df.select("member_id", "code", "award_no")) == [
        ("ann", "6_pack", 1),
        ("bob", "6_pack", 1),
    ]
    assert to_sorted_tuples(
        queries.award_ledger_upsert(spark, repeat_winners, out, fact_dir=out)
    ) == [
        ("ann", "6_pack", False, 1),
        ("bob", "retired", False, 1),
    ]
    audit_df = queries.award_ledger_audit(
        spark, repeat_winners, year=2023, fact_dir=out
    )
    assert to_sorted_tuples(audit_df.select("member_id", "status")) == [
        ("ann", "pending"),
        ("bob", "pending"),
    ]


def test_backfill_accepts_unordered_years_and_resumes_after_interruption(
    spark, repeat_winners, out
):
    with stopping_at_write(3), pytest.raises(SimulatedInterruption):
        queries.award_ledger_backfill(spark, repeat_winners, out, [2023, 2021, 2022])
    assert ledger_table(spark, out).read().count() == 4
    ledger_df = queries.award_ledger_backfill(
        spark, repeat_winners, out, [2021, 2022, 2023]
    )
    assert to_sorted_tuples(ledger_df) == [
        (2021, "ann", "6_pack", True, 1, 1),
        (2022, "ann", "6_pack", False, None, 2),
        (2022, "bob", "retired", False, None, 1),
        (2023, "ann", "6_pack", True, 1, 3),
        (2023, "bob", "6_pack", True, 1, 1),
    ]


def test_idle_and_lapsed_members_at_threshold_boundaries(spark, tmp_path):
    recent_date = date(2022, 12, 22)
    visits = [
        ("led28", "2022-12-04", "ao-hill", True),
        *make_visits("led28", 1, recent_date),
        ("led29", "2022-12-03", "ao-hill", True),
        *make_visits("led29", 1, recent_date),
        *make_visits("never4", 4, recent_date),
        *make_visits("never5", 5, recent_date),
        *make_visits("quiet1", 1, date(2022, 12, 19)),
        *make_visits("quiet2", 1, date(2022, 12, 18)),
        *make_visits("quiet3", 1, date(2022, 12, 5)),
        *make_visits("quiet4", 1, date(2022, 12, 4)),
    ]
    data_dir = write_club_data(tmp_path, visits)
    idle_df = queries.idle_leaders(spark, data_dir).select(
        "member_id", "posts_2", "days_since_lead"
    )
    assert to_sorted_tuples(idle_df) == [("led29", 1, 29), ("never5", 5, None)]
    lapsed_df = queries.lapsed_members(spark, data_dir).select(
        "member_id", "week_start"
    )
    assert to_sorted_tuples(lapsed_df) == [
        ("quiet2", day("2022-12-26")),
        ("quiet3", day("2022-12-26")),
    ]
    assert to_sorted_tuples(queries.lapse_history(spark, data_dir).drop("region")) == [
        (day("2022-12-03"), 3, 0, 0, 0),
        (day("2022-12-05"), 4, 0, 0, 0),
        (day("2022-12-18"), 2, 3, 3, 0),
        (day("2022-12-19"), 6, 2, 1, 2),
        (day("2022-12-26"), 5, 2, 1, 0),
    ]


def test_weeks_are_not_split_at_year_boundary(spark, tmp_path):
    dates = [
        "2020-12-31",
        "2021-01-03",
        "2021-01-04",
        "2021-12-28",
        "2022-01-02",
        "2022-12-26",
    ]
    data_dir = write_tables(
        tmp_path,
        backblasts=[
            make_report(
                n,
                bd_date,
                make_report_text("ann"),
                pax_count=2 * n + 2,
                fng_count=n % 2,
            )
            for n, bd_date in enumerate(dates)
        ],
        member_list=[account("ann")],
    )
    weekly_df = queries.region_weekly_summary(
        spark, data_dir, period=Period(day(dates[0]), day(dates[-1]))
    )
    assert to_sorted_tuples(weekly_df.drop("region")) == [
        (day("2020-12-31"), 2, 6, 1, 2, 3.0, 3.0),
        (day("2021-01-04"), 1, 6, 0, 1, 6.0, 6.0),
        (day("2021-12-28"), 2, 18, 1, 2, 9.0, 9.0),
        (day("2022-12-26"), 1, 12, 1, 2, 12.0, 6.0),
    ]


def test_weekday_attendance_relative_to_weekly_mean(spark, tmp_path):
    monday = "2021-03-01"
    tuesday = "2021-03-02"
    sunday = "2021-03-07"
    counts = [
        ("hill", monday, 2),
        ("hill", tuesday, 6),
        ("lake", monday, 24),
        ("lake", sunday, 8),
    ]
    workouts = [
        dict(
            region=REGION,
            ao=f"ao-{site}",
            bd_date=day(bd_date),
            pax_count=pax_count,
            fng_count=1,
        )
        for site, bd_date, pax_count in counts
    ]
    data_dir = write_tables(tmp_path, beatdown_info=workouts)
    assert_same_rows(
        to_sorted_tuples(queries.weekday_relativity(spark, data_dir)),
        [(REGION, 1, "Monday", 0.3, 0.0), (REGION, 2, "Tuesday", -0.4, 0.5)],
    )
    assert_same_rows(
        to_sorted_tuples(queries.weekday_relativity_daily(spark, data_dir)),
        [(REGION, 1, "Monday", 0.95, 0.5), (REGION, 2, "Tuesday", -0.55, -0.25)],
    )


def test_mention_with_display_name_matches_roster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        backblasts=[
            make_report(1, "2022-03-01", make_report_text("ann|Ann", "bob|Bob", "bob"))
        ],
        bd_attendance=[make_post(member, "2022-03-01") for member in ("ann", "cy")],
        channel_list=channels("hill"),
    )
    mismatches_df = queries.roster_report_mismatches(spark, data_dir).select(
        "member_id", "found_in"
    )
    assert to_sorted_tuples(mismatches_df) == [("bob", "report"), ("cy", "roster")]
