"""Declarative rules for automatic achievements: the measure and threshold for each award code."""

from dataclasses import dataclass

from muster.plans.awards.profiles import IS_POST


@dataclass(frozen=True)
class Measure:
    """A count that accumulates over the year. All string fields are Spark SQL expressions.

    Attributes:
        final: the measure's value in a member's yearly profile.
        gain: the condition under which a fact row increments the count.
        per: the column to group the count by; the maximum across groups is used.
        once_per_site: whether only the first qualifying row at each site counts.
    """

    final: str
    gain: str
    per: str = "year_num"
    once_per_site: bool = False


@dataclass(frozen=True)
class Rule:
    code: str
    measure: Measure
    threshold: int


_IS_LEAD = f"{IS_POST} AND lead_flag"

POSTS = Measure("posts_year + blackops_year", f"({IS_POST}) OR blackops_flag")
WEEKLY_POSTS = Measure(
    "all_posts_week_max", "standard_flag OR blackops_flag", per="week_monday"
)
POSTS_AT_ONE_SITE = Measure("best_site_posts", IS_POST, per="site_id")
LEADS = Measure("leads_year", _IS_LEAD)
MONTHLY_LEADS = Measure("leads_month_max", _IS_LEAD, per="month_num")
WEEKLY_LEADS = Measure("leads_week_max", _IS_LEAD, per="week_monday")
MONTHLY_PLACES_LED = Measure(
    "places_led_month_max",
    "standard_flag AND lead_flag",
    per="month_num",
    once_per_site=True,
)
STUDY_SESSIONS = Measure("qsource_year", "qsource_flag")
MONTHLY_STUDY_SESSIONS = Measure(
    "qsource_posts_month_max", "qsource_flag", per="month_num"
)
STRENGTH_TESTS = Measure("forge_year", f"{IS_POST} AND forge_flag")

# Award codes granted automatically, without a tag, and their thresholds.
RULES = (
    Rule("the_priest", STUDY_SESSIONS, 25),
    Rule("the_monk", MONTHLY_STUDY_SESSIONS, 4),
    Rule("leader_of_men", MONTHLY_LEADS, 4),
    Rule("the_boss", MONTHLY_LEADS, 6),
    Rule("be_the_hammer_not_the_nail", WEEKLY_LEADS, 6),
    Rule("cadre", MONTHLY_PLACES_LED, 7),
    Rule("el_presidente", LEADS, 20),
    Rule("6_pack", WEEKLY_POSTS, 6),
    Rule("el_quatro", POSTS, 25),
    Rule("golden_boy", POSTS, 50),
    Rule("centurion", POSTS, 100),
    Rule("karate_kid", POSTS, 150),
    Rule("crazy_person", POSTS, 200),
    Rule("holding_down_the_fort", POSTS_AT_ONE_SITE, 50),
    Rule("fire_and_steel", STRENGTH_TESTS, 20),
)

# Automatic and tagged codes shown on the award board, in catalogue order.
BOARD_CODES = tuple(
    """the_priest the_monk night_owl leader_of_men the_boss be_the_hammer_not_the_nail cadre
    ice_breaker el_presidente el_quatro golden_boy centurion karate_kid crazy_person long_haul
    holding_down_the_fort fire_and_steel storm_rider 6_pack road_crew first_light""".split()
)
