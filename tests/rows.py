"""Factory helpers for source table rows. All people and texts in the tests are fictional."""

from datetime import date, datetime

REGION = "club_a"


def day(iso_date: str | None) -> date | None:
    return date.fromisoformat(iso_date) if iso_date else None


def make_report(
    report_id: int,
    workout_date: str | None,
    text: str | None,
    site="ao-hill",
    at=None,
    **overrides,
) -> dict:
    return {
        "backblast_id": report_id,
        "region": REGION,
        "ao": site,
        "bd_date": day(workout_date),
        "backblast": text,
        "posted_at": datetime.fromisoformat(at or workout_date or "2022-01-01"),
        **overrides,
    }


def make_report_text(
    leader: str, *attendees: str, title: str = "Morning", extra: str = ""
) -> str:
    """Return the text of a well-formed report."""
    mentions = " ".join(f"<@{member}>" for member in attendees)
    return f"{title}\nQ: <@{leader}>\nPAX: {mentions}\n{extra}\nDone"


def make_post(
    member: str | None,
    workout_date: str | None,
    site="hill",
    leader=None,
    at=None,
    **overrides,
) -> dict:
    return {
        "user_id": member,
        "region": REGION,
        "ao_id": site,
        "bd_date": day(workout_date),
        "q_user_id": leader,
        "recorded_at": datetime.fromisoformat(at or workout_date or "2022-01-01"),
        **overrides,
    }


def account(member: str, **profile) -> dict:
    return {
        "id": member,
        "region": REGION,
        "profile": {"display_name": member.title(), **profile},
    }


def channels(*sites: str) -> list[dict]:
    return [{"id": site, "region": REGION, "name": f"ao-{site}"} for site in sites]
