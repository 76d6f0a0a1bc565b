"""All public queries and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from muster.jobs.awards import award_ledger_backfill, award_ledger_upsert, awards_run
from muster.jobs.delivery import notification_delivery
from muster.jobs.digest import weekly_digest_run
from muster.jobs.fact import (
    attendance_fact,
    fact_corrections_merge,
    fact_csv_handoff,
    member_directory,
    rejected_attendance,
)
from muster.jobs.refresh import fact_incremental_refresh
from muster.jobs.regions import (
    all_regions_union,
    approx_unique_posters,
    cross_region_post_counts,
    region_weekly_summary,
)
from muster.models.lapse_risk import lapse_risk_model
from muster.models.leaders import leader_suggestions
from muster.models.report_category import report_category_model
from muster.models.segments import member_segments
from muster.models.turnout import turnout_forecast
from muster.plans.awards.achievements import (
    achievement_earned_dates,
    achievements_wide,
    automatic_achievements,
    award_progress,
    manual_achievements,
)
from muster.plans.awards.ledger import award_ledger_audit
from muster.plans.awards.profiles import (
    member_month_profile,
    member_week_profile,
    member_year_profile,
)
from muster.plans.awards.standings import (
    member_weekly_points,
    region_leaderboard,
    yearly_points_standings,
)
from muster.plans.community.company import approx_site_overlap, workout_circles
from muster.plans.community.identities import member_identity_clusters
from muster.plans.community.leadership import leader_influence_rank, leader_lineage
from muster.plans.engagement.attention import (
    idle_leaders,
    lapsed_members,
    leader_coverage,
    recent_newcomers,
)
from muster.plans.engagement.homes import (
    home_site,
    home_site_history,
    site_travel_matrix,
)
from muster.plans.engagement.loyalty import (
    attendance_streaks,
    cohort_retention,
    first_lead_wait,
)
from muster.plans.engagement.weeks import lapse_history, member_week_grid
from muster.plans.fact.reports import classify_reports, parse_reports, report_mentions
from muster.plans.fact.roster import missing_reports, roster_fill
from muster.plans.quality.dates import bad_date_repair, calendar_parts
from muster.plans.quality.keys import (
    actual_site_resolution,
    join_key_checks,
    unmatched_sites,
)
from muster.plans.quality.parsing import (
    reconcile_attendance,
    report_parse_coverage,
    roster_report_mismatches,
    untagged_name_matching,
)
from muster.plans.regions.estimates import (
    approx_rolling_active,
    approx_turnout_quantiles,
)
from muster.plans.regions.factors import site_weekday_factors
from muster.plans.regions.inventory import region_catalog, region_extents, site_extents
from muster.plans.regions.turnout import (
    region_daily_totals,
    site_week_totals,
    weekday_mean_turnout,
    weekday_relativity,
    weekday_relativity_daily,
    weekly_counts,
)
from muster.plans.regions.visitors import member_site_history, visitor_flows
from muster.plans.regions.weekly import (
    category_weekly,
    reports_per_week,
    site_month_scorecard,
    workout_register,
)
from muster.plans.schedule.calendars import schedule_calendar_cells, schedule_vs_actual
from muster.streaming.activity import stream_activity_spells, stream_weekly_activity
from muster.streaming.milestones import stream_milestone_awards
from muster.streaming.overdue import stream_overdue_reports
from muster.streaming.reports import stream_report_ingest
from muster.streaming.roster import stream_roster_upsert

__all__ = [name for name in dir() if not name.startswith("_")]
