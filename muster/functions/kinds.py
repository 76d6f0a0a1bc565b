"""Classify rows by workout kind, site and source database."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from muster.functions.dates import WEDNESDAY, iso_day
from muster.settings import REGION_PREFIX, REGULAR_SITE_PREFIX

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class KindRule:
    """Rule that matches reports of a workout kind by ``site`` or by title.

    Attributes:
        site: the channel dedicated to this kind.
        words: title keywords, matched case-insensitively as whole words.
        pattern: a regular expression matched anywhere in the title.
        weekday: if set, restricts matches to this ISO weekday.
    """

    site: str
    words: tuple[str, ...]
    pattern: str | None = None
    weekday: int | None = None

    def matches(self) -> Column:
        """Return a non-null match flag. Requires ``title``, ``site`` and ``bd_date`` columns."""
        keywords = "|".join(map(re.escape, self.words))
        patterns = [
            f"(?<!{_WORD_CHARACTER})(?:{keywords})(?!{_WORD_CHARACTER})",
            self.pattern,
        ]
        is_match = col("title").rlike("(?iu)" + "|".join(filter(None, patterns)))
        is_match |= col("site") == self.site
        if self.weekday is not None:
            is_match &= iso_day() == self.weekday
        return coalesce(is_match, lit(False))


# Special workout kinds, with their channels and title keywords.
KIND_RULES = {
    "ruck": KindRule("rucking", ("pre-ruck", "preruck")),
    "qsource": KindRule("qsource", ("qsource",), pattern=r"q[1-9]\.[1-9]"),
    "blackops": KindRule("blackops", ("blackops",)),
    "forge": KindRule("ao-forge", ("forge",)),
}

# Proposed rules, for comparison with the current ones.
TRIAL_RULES = {
    "ruck": replace(KIND_RULES["ruck"], words=("pre-ruck", "preruck", "ruck")),
    "qsource": replace(KIND_RULES["qsource"], pattern=None),
    "forge": replace(KIND_RULES["forge"], weekday=WEDNESDAY),
}

# Channels for social events, which do not count as workouts.
SOCIAL_SITES = ("1st-f", "2nd-f", "3rd-f")

KIND_FLAGS = tuple(f"{kind}_flag" for kind in KIND_RULES)


def is_plain() -> Column:
    """Exclude ruck, qsource (study) and blackops (unscheduled), but not forge (strength test)."""
    return expr("NOT (ruck_flag OR qsource_flag OR blackops_flag)")


def is_standard() -> Column:
    """Check whether a workout satisfies `is_plain` and is not in a social channel."""
    return is_plain() & ~coalesce("site", lit("")).isin(*SOCIAL_SITES)


def at_regular_site() -> Column:
    return col("site").startswith(REGULAR_SITE_PREFIX)


def in_regional_database() -> Column:
    """Match regional databases, excluding test copies and unrelated ones on the same server."""
    return col("region").startswith(REGION_PREFIX)
