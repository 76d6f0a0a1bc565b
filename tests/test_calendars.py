"""Tests for sign-up calendar parsing. The pages are synthetic and often intentionally malformed."""

import html
import random
import re
from datetime import datetime

from muster import queries
from tests.rows import REGION, day
from tests.support import run_sql, to_sorted_tuples, write_tables

CALENDAR_CLASS_ATTR = 'class="pta-sus-calendar"'


def make_page(
    page_id, markup, fetched="2022-12-01", url="https://example.org/ao-hill/"
):
    fetched_at = datetime.fromisoformat(fetched)
    return dict(
        page_id=page_id, region=REGION, url=url, fetched_at=fetched_at, html=markup
    )


def table(*rows):
    rendered_rows = (
        "".join(f"<td>{html.escape(cell)}</td>" for cell in row) for row in rows
    )
    return (
        f"<table {CALENDAR_CLASS_ATTR}>"
        + "".join(f"<tr>{row}</tr>" for row in rendered_rows)
        + "</table>"
    )


def cells_by_page(spark, tmp_path, html_pages):
    data_dir = write_tables(
        tmp_path,
        schedule_pages=[make_page(i, markup) for i, markup in enumerate(html_pages)],
    )
    cells = to_sorted_tuples(queries.schedule_calendar_cells(spark, data_dir))
    return [
        [row[1:] for row in cells if row[0] == page_id]
        for page_id in range(len(html_pages))
    ]


def test_identifies_calendar_table(spark, tmp_path):
    calendar_body = "<tr><td>x</td></tr></table>"
    other_body = "<tr><td>wrong</td></tr></table>"
    with_calendar = [
        f"<TABLE CLASS='wide pta-sus-calendar'>{calendar_body}",
        f"<table class=pta-sus-calendar>{calendar_body}<table {CALENDAR_CLASS_ATTR}>{other_body}",
        f'<table class="pta-sus-calendar-key">{other_body}<table {CALENDAR_CLASS_ATTR}>{calendar_body}',
        f"<!-- <table {CALENDAR_CLASS_ATTR}>{other_body} --><script>'<table {CALENDAR_CLASS_ATTR}>'</script><table {CALENDAR_CLASS_ATTR}>{calendar_body}",
        f"<div {CALENDAR_CLASS_ATTR}><div>hint<br></div><table>{calendar_body}<table>{other_body}</div>",
        f"<![if old]><![nonsense]><div {CALENDAR_CLASS_ATTR}/><table title='a > b'>{calendar_body}",
        f"<table><tr><td><div {CALENDAR_CLASS_ATTR}><table>{calendar_body}</div></td><td>wrong</td></tr></table>",
        f"<template><template></template><table {CALENDAR_CLASS_ATTR}>{other_body}</template><table {CALENDAR_CLASS_ATTR}>{calendar_body}",
        f"<table {CALENDAR_CLASS_ATTR}><template><tr><td>wrong</td></tr></template>{calendar_body}",
        f"<ul><li {CALENDAR_CLASS_ATTR}><ul><li>a<li><table>{calendar_body}",
        f"<p {CALENDAR_CLASS_ATTR}><table>{calendar_body}",
        f"&#{'9' * 5000};<table {CALENDAR_CLASS_ATTR}>{calendar_body}",
        f"<table {CALENDAR_CLASS_ATTR}><tr><td>&#{'0' * 5000}120;</table>",
    ]
    without_calendar = [
        f"<ul><li {CALENDAR_CLASS_ATTR}>a<li><table>{other_body}",
        f"<dl><dt {CALENDAR_CLASS_ATTR}><b>a<dd><table>{other_body}",
        f"<p {CALENDAR_CLASS_ATTR}>a<div><table>{other_body}",
        f"<!DOCTYPE html><p {CALENDAR_CLASS_ATTR}><table>{other_body}",
        f"<table><tr><td {CALENDAR_CLASS_ATTR}>a<td><table>{other_body}",
        f"<div {CALENDAR_CLASS_ATTR}>empty</div><table>{other_body}",
        f"<main><span {CALENDAR_CLASS_ATTR}></main><table>{other_body}",
        f"<img {CALENDAR_CLASS_ATTR}><table {CALENDAR_CLASS_ATTR}>{other_body}",
        f"<table data-{CALENDAR_CLASS_ATTR}>{other_body}",
        f"<!-- never closed > <table {CALENDAR_CLASS_ATTR}>{other_body}",
        "<h1>Try again later</h1>",
        "",
        None,
    ]
    actual = cells_by_page(spark, tmp_path, with_calendar + without_calendar)
    assert actual == [[(1, 1, False, "x")]] * len(with_calendar) + [[]] * len(
        without_calendar
    )


def test_parses_rows_cells_and_text(spark, tmp_path):
    markup = f"""<table {CALENDAR_CLASS_ATTR}><caption>no cell</caption>
        <thead><th colspan=2>A &amp; B<th>caf&eacute;&#8211;&nbsp;&nbsp;x</thead>
        <tr></tr>
        <tr><td> <b>one</b><br>two<!-- no --><style>no</style><td>&nbsp;
        <tr><td>in<table><tr><td>ner</td></tr></table></td>stray<td>cut &amp"""
    assert cells_by_page(spark, tmp_path, [markup]) == [
        [
            (1, 1, True, "A & B"),
            (1, 2, True, "café– x"),
            (3, 1, False, "one two"),
            (3, 2, False, ""),
            (4, 1, False, "inner"),
            (4, 2, False, "cut &"),
        ]
    ]


def test_rendered_tables_round_trip(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["<td>", "&amp;", "é", '"', "a b", "💪", "</table>", ""]
    grids = [
        [
            ["".join(rng.choices(fragments, k=3)) for _ in range(4)]
            for _ in range(num_rows)
        ]
        for num_rows in range(20)
    ]
    assert cells_by_page(spark, tmp_path, [table(*grid) for grid in grids]) == [
        [
            (r, c, False, cell)
            for r, row in enumerate(grid, 1)
            for c, cell in enumerate(row, 1)
        ]
        for grid in grids
    ]


def test_sample_pages_match_regex_reference(spark, sample_dir):
    """The sample calendars are well formed and not nested, so regexes can also parse them."""
    expected = []
    for page_id, markup in to_sorted_tuples(
        run_sql(sample_dir, "SELECT page_id, html FROM schedule_pages")
    ):
        visible_html = re.sub(
            r"(?s)<!--.*?-->|<(script|style)>.*?</\1>", "", markup or ""
        )
        calendar = re.search(r"(?s)pta-sus-calendar[ '\"].*?</table>", visible_html)
        for r, row in enumerate(calendar[0].split("<tr>")[1:] if calendar else [], 1):
            for c, (tag, inner_html) in enumerate(
                re.findall(r"(?si)<(t[dh])\b.*?>(.*?)</\1>", row), 1
            ):
                text = html.unescape(
                    re.sub("<.*?>", "", inner_html.replace("<br>", " "))
                )
                expected.append((page_id, r, c, tag == "th", " ".join(text.split())))
    assert (
        expected
        and to_sorted_tuples(queries.schedule_calendar_cells(spark, sample_dir))
        == expected
    )


def test_reconciles_scheduled_slots_with_recorded_workouts(spark, tmp_path):
    latest_calendar = table(
        ("Date", "Time", "Q"),
        ("2022-12-05", "", "Ann"),
        ("2022-12-05", "", "second row"),
        ("2022-12-06", "", "ann"),
        ("2022-12-07", "", ""),
        ("2022-12-08", "", "Ann"),
        ("2023-01-01",),
        ("2022-02-30", "", "no date"),
        ("TBD", "", "no date"),
    )
    pages = [
        make_page(1, table(("2022-12-05", "", "lower id")), fetched="2022-12-02"),
        make_page(
            2,
            latest_calendar,
            fetched="2022-12-02",
            url="https://example.org/sites/ao-hill//",
        ),
        make_page(3, table(("2022-12-07", "", "older"), ("2023-01-02", "", "Bo"))),
    ]
    workouts = [
        {"region": REGION, "ao": "ao-hill", "bd_date": day(f"2022-12-0{n}"), "coq": coq}
        for n in (5, 6, 7)
        for coq in (" Ann ", " Ann ", None)
    ]
    data_dir = write_tables(tmp_path, schedule_pages=pages, beatdown_info=workouts)
    assert to_sorted_tuples(queries.schedule_vs_actual(spark, data_dir)) == [
        (REGION, "ao-hill", day("2022-12-05"), "Ann", "as_planned"),
        (REGION, "ao-hill", day("2022-12-06"), "ann", "substitute"),
        (REGION, "ao-hill", day("2022-12-07"), None, "unplanned"),
        (REGION, "ao-hill", day("2022-12-08"), "Ann", "not_held"),
        (REGION, "ao-hill", day("2023-01-01"), None, "open"),
        (REGION, "ao-hill", day("2023-01-02"), "Bo", "booked"),
    ]
