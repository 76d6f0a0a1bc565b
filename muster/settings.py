"""Default dates and thresholds.

Jobs never read the system clock: every date is a parameter, so runs are reproducible. The defaults
match the data extract of Sunday 1 January 2023.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def calendar_year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def iso_year(cls, year: int) -> "Period":
        num_weeks = date(year, 12, 28).isocalendar().week
        return cls(
            date.fromisocalendar(year, 1, 1), date.fromisocalendar(year, num_weeks, 7)
        )

    def whole_weeks(self) -> "Period":
        """Return the period expanded to full Monday-to-Sunday weeks."""
        return Period(
            self.first - timedelta(days=self.first.weekday()),
            self.last + timedelta(days=6 - self.last.weekday()),
        )


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying a member as lapsed or idle (due to lead).

    Attributes:
        quiet_weeks: weeks without a post after which a member has lapsed.
        reminder_weeks: weeks for which a lapsed member is still reported.
        idle_weeks: weeks since the last lead beyond which an active member is idle.
        idle_posts: recent post count above which a member who has never led is idle.
    """

    quiet_weeks: int = 2
    reminder_weeks: int = 2
    idle_weeks: int = 4
    idle_posts: int = 4

    def __post_init__(self) -> None:
        if self.quiet_weeks < 1 or self.reminder_weeks < 1:
            raise ValueError("quiet_weeks and reminder_weeks must be at least 1")

    @property
    def watched_weeks(self) -> int:
        return self.quiet_weeks + self.reminder_weeks


RUN_DATE = date(2023, 1, 1)
THRESHOLDS = Thresholds()
AWARD_YEAR = 2022
# Award year of the manually maintained ledger, which does not record the year.
LEDGER_YEAR = 2022
# Cutoff date (inclusive) for earning the year's awards.
PROGRESS_DATE = date(2022, 12, 31)
COMPARISON_YEAR = 2021
HOME_SITE_WEEKS = 8

# Workout dates outside this range are treated as data entry errors.
PLAUSIBLE_DATES = Period(date(2020, 1, 1), date(2022, 12, 31))
# Workout date range for the analyses of turnout by weekday.
STUDY_DATES = Period(date(2020, 1, 1), date(2021, 12, 31))
# Weeks included in the region summary, filtered by their first workout date.
SUMMARY_WEEKS = Period(date(2021, 8, 2), date(2022, 1, 9))
# Holdout period for forecasts and suggestions, which are based on earlier workouts.
HELD_OUT_WEEKS = Period(date(2022, 11, 7), date(2022, 12, 31))

REGION_PREFIX = "club_"
REGULAR_SITE_PREFIX = "ao"
UNKNOWN_SITE = "unknown"
