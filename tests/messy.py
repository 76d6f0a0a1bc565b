"""Generate a small dataset with frequent data quality issues, so that edge cases overlap.

All names, addresses and texts are synthetic, and many are intentionally malformed.
"""

import random
from datetime import date, datetime, time, timedelta

REGIONS = ["club_north", "club_south", "club_metro", "clubhouse"]
_SITES = [
    *"ao-hill ao-hill ao-hill ao-lake ao-mill ao_pier ao-yard ao-Zoo ao-école ao-forge".split(),
    *"rucking qsource blackops 1st-f run-club".split(),
]
_NAMES = [
    "Gasket",
    "Gasket",
    "gasket",
    "Basket",
    "Gaskets",
    "Gasket (Metro)",
    "Turnip ",
    " Turnip",
    "Smörgås",
    "Smorgås",
    "Ladle 💪",
    "Ladle \uff5e",
    'Say "hi", \\o/',
    "(South)",
    "  ",
    "",
    None,
]
_TITLES = [
    *["Morning"] * 12,
    "Pre-Ruck",
    "preruck2",
    "ruck",
    "QSource",
    "(Q4.11)",
    "q0.1",
    "BLACKOPS forge",
    "éforge",
    "forge_",
    "Forge!",
    "blackops qsource",
    "forge²",
    "",
]
_LABELS = [
    *["{}: "] * 8,
    "{}:",
    "{} ",
    "{}",
    "{} :",
    "_{}:_ ",
    "{}:\u00a0",
    "{}:\n",
    "Co{}: ",
    "{}-",
]
_UNTAGGED = ["@Gasket_", "*gaskt*", "smörgas", "Nick1", "ladle 💪x", "<@"]
_DISPLAY_NAMES = [
    *_NAMES,
    "Nick1 ( south )",
    "Nick2(Metro) (x)",
    "Nick3 (North",
    "Nick0",
]
_DATABASES = [*REGIONS[1:], "club_empty", "Club_x", "clubXy"]
# Members with these id suffixes first attend in the final weeks of the dataset.
_NEWCOMERS = ("-37", "-38", "-39")
_EXTRAS = [
    "Achievement: night_owl",
    "achievement:the_monk\u00a0",
    "ACHIEVEMENT: Night_Owl, cadre",
    "Achievement: ",
    "achievement: el_quatro",
    "Points: 5",
    "patch_points: -12 ",
    "Points: 1234567",
    "points: five",
    "points: ٣",
    "AO: <#C0-ao-hill|hill>",
    "Where: #AO-Lake ",
    "Location:",
    "ao: <#C1-ao-mill",
    "where: behind the mill",
    'He said "go", \\ then\u2028left\r',
]
_CODES = "the_monk night_owl leader_of_men cadre el_quatro 6_pack golden_boy the_boss".split()


def generate_messy_tables(seed: int, num_workouts: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every source table, enforcing only the constraints the sources guarantee."""
    generator = _MessyDataGenerator(seed)
    for workout_index in range(num_workouts):
        generator.add_workout(workout_index)
    return generator.tables


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.tables = {
            "backblasts": [],
            "bd_attendance": [],
            "attendance_view": [],
            "beatdown_info": [],
            "q_fixes": [],
            "region_dbs": [{"db_name": name} for name in _DATABASES],
            "member_list": [
                self._account(r, n) for r in range(len(REGIONS)) for n in range(40)
            ],
            "channel_list": [
                row for r in range(len(REGIONS)) for row in self._channels(r)
            ],
            "site_qs": [self._site_leader() for _ in range(45)] * 2,
            "achievement_list": [
                self._award(n, code)
                for n, code in enumerate([*_CODES, None, "el_quatro"])
            ],
            "awarded_table": [self._ledger_row() for _ in range(40)],
        }

    def maybe(self, value, null_rate: float = 0.04):
        return None if self.random.random() < null_rate else value

    def member(self, region_index: int) -> str:
        """Return a member id skewed toward the region's regulars, or rarely a visitor or unknown id."""
        if self.random.random() < 0.04:
            return self.pick(
                ["U0-1", "U1-1", "", "nobody", f"U{region_index}-1|gasket"]
            )
        return f"U{region_index}-{int(40 * self.random.random() ** 3)}"

    def _account(self, region_index: int, member_index: int) -> dict:
        email_template = self.pick(["a{}@example.org", " A{}@Example.org", ""])
        profile = {
            "display_name": self.pick([*_NAMES, *[f"Nick{member_index}"] * 12]),
            "real_name": self.maybe(self.pick(["Al Ek", "al ek ", "Bo Li", ""])),
            "email": self.maybe(email_template.format(self.random.randrange(70))),
        }
        return {
            "id": f"U{region_index}-{member_index}",
            "region": REGIONS[region_index],
            "real_name": self.pick(["Al Ek", "", None]),
            "deleted": self.pick([True, False, None]),
            "profile": self.maybe(profile),
        }

    def _channels(self, region_index: int) -> list[dict]:
        """Return channel rows, omitting the private ``ao-yard`` and duplicating the name ``ao-lake``."""
        channels = [(site, site) for site in sorted(set(_SITES) - {"ao-yard"})] + [
            ("old", "ao-lake")
        ]
        return [
            {
                "id": f"C{region_index}-{key}",
                "region": REGIONS[region_index],
                "name": name,
            }
            for key, name in channels
        ]

    def _site_leader(self) -> dict:
        region_index = self.random.randrange(3)
        return {
            "ao": self.maybe(self.pick(_SITES)),
            "region": REGIONS[region_index],
            "site_q": self.maybe(self.pick(_NAMES), 0.5),
            "user_id": self.maybe(self.member(region_index), 0.1),
        }

    def _award(self, award_index: int, code: str | None) -> dict:
        name = self.maybe(f"N{award_index}", 0.3)
        verb = self.maybe("v", 0.3)
        return {"list_pos": 50 - award_index, "code": code, "name": name, "verb": verb}

    def _ledger_row(self) -> dict:
        codes = [*_CODES[:5], "retired"]
        flags = {
            f"{code}_awarded": self.pick([True, False, None, None]) for code in codes
        }
        return {"pax_id": self.member(self.random.randrange(3)), **flags}

    def _day(self) -> date:
        start_date, num_days = self.pick(
            [
                (date(2022, 10, 25), 72),
                (date(2021, 12, 18), 30),
                (date(2020, 12, 24), 730),
            ]
        )
        return start_date + timedelta(days=self.random.randrange(num_days))

    def _arrival(self, workout_date: date) -> datetime:
        delay_days = self.pick([0, 0, 0, 0, 1, 2, 2, 3, 45, 60, 61])
        return datetime.combine(
            workout_date + timedelta(days=delay_days), time(self.pick([0, 12, 23]))
        )

    def _text(self, attendees: list[str]) -> str | None:
        def format_mentions(label: str, member_ids: list[str]) -> str:
            mentions = [f"<@{member}>" for member in member_ids]
            if self.random.random() < 0.25:
                mentions.append(self.pick(_UNTAGGED))
            return self.pick(_LABELS).format(label) + self.pick([" ", ", ", ""]).join(
                mentions
            )

        lines = [
            format_mentions(self.pick(["PAX", "pax"]), attendees[1:]),
            format_mentions("Q", attendees[:1]),
        ]
        lines += self.random.sample(_EXTRAS, self.pick([0, 0, 1, 3]))
        self.random.shuffle(lines)
        text = self.pick(["\n", "\n", "\r\n"]).join(
            [self.pick(_TITLES), *lines, " Done "]
        )
        return self.pick([text] * 20 + [text[: len(text) // 2], "", None])

    def add_workout(self, workout_index: int) -> None:
        region_index = self.pick([0, 0, 0, 1, 1, 2, 3])
        site = self.pick(_SITES)
        workout_date = self._day()
        reported_date = workout_date
        if self.random.random() < 0.03:
            reported_date = self.pick(
                [
                    None,
                    date(1970, 1, 1),
                    date(2020, 2, 29),
                    workout_date.replace(year=2032),
                ]
            )
        attendees = [
            self.member(region_index) for _ in range(self.random.randint(1, 7))
        ]
        if workout_date < date(2022, 12, 2):
            attendees = [m for m in attendees if not m.endswith(_NEWCOMERS)] or [
                "nobody"
            ]
        common_fields = {"region": REGIONS[region_index], "bd_date": reported_date}
        workout = {
            **common_fields,
            "ao": self.pick([site] * 20 + [site.upper(), f"{site} ", None]),
            "q": self.pick(_NAMES),
            "coq": self.maybe("Turnip", 0.8),
            "pax_count": self.pick([len(attendees)] * 12 + [0, 0, 150, None]),
            "fng_count": self.pick([0, 0, 0, 2, None]),
        }
        self.tables["beatdown_info"] += [workout] * self.pick([0, 1, 1, 1, 2])
        text = self._text(attendees)
        for copy_index in range(self.pick([0, 0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
            text = self.pick([text, text, self._text(attendees)])
            report = {
                **workout,
                "backblast_id": 10 * workout_index - copy_index,
                "backblast": text,
            }
            self.tables["backblasts"].append(
                {**report, "posted_at": self._arrival(workout_date)}
            )
        self._add_posts(
            common_fields,
            f"C{region_index}-{self.pick([site] * 25 + ['old'])}",
            attendees,
            workout_date,
        )
        for _ in attendees:
            name = self.pick(_DISPLAY_NAMES)
            self.tables["attendance_view"].append(
                {**common_fields, "pax": name, "ao": self.maybe(site)}
            )
        if self.random.random() < 0.2:
            self.tables["q_fixes"] += [
                {**common_fields, "pax": self.pick([*_NAMES, "Nick0", "Nick1"])}
            ] * 2

    def _add_posts(
        self,
        common_fields: dict,
        site_id: str,
        attendees: list[str],
        workout_date: date,
    ) -> None:
        recorded_at = self._arrival(workout_date)
        for member in attendees + attendees[: self.pick([0, 0, 2])]:
            self.tables["bd_attendance"].append(
                {
                    **common_fields,
                    "user_id": self.maybe(member),
                    "ao_id": self.maybe(site_id),
                    "q_user_id": self.maybe(
                        self.pick([attendees[0]] * 5 + attendees), 0.1
                    ),
                    "recorded_at": self.pick(
                        [recorded_at] * 3 + [self._arrival(workout_date)]
                    ),
                }
            )
