"""Reading labels, tags and kinds from reports. The texts are made up, many damaged on purpose."""

import random

from muster import queries
from tests.rows import account, make_report
from tests.support import to_sorted_tuples, write_tables


def run_query_on_texts(spark, tmp_path, query, texts, **tables):
    reports = [
        make_report(report_id, "2022-03-01", text)
        for report_id, text in enumerate(texts)
    ]
    return query(spark, write_tables(tmp_path, backblasts=reports, **tables))


def test_parses_pax_and_q_lines(spark, tmp_path):
    cases = {
        "T\nPAX: <@a> <@b>\nQ: <@a>\nend": ("<@a> <@b>", "<@a>"),
        "T\nPAX:<@a> <@b>\nQ<@c>\n": ("<@a> <@b>", "<@c>"),
        "T\npax <@a>\nq :<@c>\n": ("<@a>", "<@c>"),
        "T\n_Pax:_ <@a>\n_Q: x\n": ("_ <@a>", " x"),
        "T\nPAX:\u00a0<@a>\u2028<@b>\n": ("<@a>\u2028<@b>", None),
        "T\r\nPAX: <@a>\r\nQ: <@b>\r\n": ("<@a>\r", "<@b>\r"),
        "T\nCoQ: <@z>\nQ: <@a>\n": (None, "<@z>"),
        "PAX:\n<@a>\n": ("<@a>", None),
        "PAX: \nPAX: <@a>\n": (None, None),
        "PAX:x\nQ<#c>\nPAX:\x1cx\n": (None, None),
        "T\nPAX: <@a>": (None, None),
        "": (None, None),
        None: (None, None),
    }
    parsed_df = run_query_on_texts(spark, tmp_path, queries.parse_reports, cases)
    actual = to_sorted_tuples(parsed_df.select("backblast_id", "pax_list", "q_list"))
    assert [row[1:] for row in actual] == list(cases.values())


def brute_force_parse_line(text, keyword):
    """Extract a label's value by trying every variant and its required suffix at each position."""
    whitespace = " \n\u00a0"
    labels = [(f"_{keyword}:", ""), (f"{keyword}:", "<"), (keyword, "<@")]
    for sep in whitespace:
        labels += [
            (f"{keyword}:{sep}", ""),
            (f"{keyword}{sep}:", ""),
            (f"{keyword}{sep}", "<"),
        ]
    for start in range(len(text)):
        for label, suffix in labels:
            if text.lower().startswith(label + suffix, start):
                value, line_feed, _ = text[start + len(label) :].partition("\n")
                return value if value and line_feed else None
    return None


def test_pax_and_q_parsing_matches_brute_force_on_random_text(spark, tmp_path):
    tokens = ["pax", "PAX", "Q", "q", "<@", *":::_<> \u00a0\n\nx"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(tokens, k=12)) for _ in range(20_000)]
    parsed_df = run_query_on_texts(spark, tmp_path, queries.parse_reports, texts)
    assert to_sorted_tuples(parsed_df.select("backblast_id", "pax_list", "q_list")) == [
        (
            report_id,
            brute_force_parse_line(text, "pax"),
            brute_force_parse_line(text, "q"),
        )
        for report_id, text in enumerate(texts)
    ]


def test_parses_title_achievement_and_points(spark, tmp_path):
    cases = {
        "One\nACHIEVEMENT:\u00a0The Monk \r\npatch_points: 5 \n": (
            "One",
            "The Monk",
            "5",
        ),
        "\nAchievement: \nAchievement: late\nPoints: 3": ("", None, None),
        "Only a title\r": ("Only a title\r", None, None),
        None: (None, None, None),
    }
    parsed_df = run_query_on_texts(spark, tmp_path, queries.parse_reports, cases)
    actual = to_sorted_tuples(
        parsed_df.select("backblast_id", "title", "achievement", "points")
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_classification_requires_whole_word_match_in_title(spark, tmp_path):
    cases = {
        "PRE-RUCK and Forge!": {"ruck", "forge"},
        "(Q4.11)": {"qsource"},
        "#blackops": {"blackops"},
        "éforge forge_ forge2 ruck q0.1": set(),
        "Morning\nforge": set(),
        None: set(),
    }
    rows = (
        run_query_on_texts(spark, tmp_path, queries.classify_reports, cases)
        .orderBy("backblast_id")
        .collect()
    )
    categories = ("ruck", "qsource", "blackops", "forge")
    assert [{c for c in categories if row[f"{c}_flag"]} for row in rows] == list(
        cases.values()
    )


def test_mentions_are_extracted_verbatim_and_deduplicated(spark, tmp_path):
    texts = [
        "T\nPAX: <@a><@a> <@b|bo> <@>\nQ: <@c> <@a>\nthanks <@d>\n",
        "T\nPAX: <@cut\nQ: <@e>\n",
        "T\nPAX: nobody\n",
    ]
    mentions_df = run_query_on_texts(spark, tmp_path, queries.report_mentions, texts)
    assert to_sorted_tuples(
        mentions_df.select("backblast_id", "member_id", "lead_flag")
    ) == [
        (0, "", False),
        (0, "a", True),
        (0, "b|bo", False),
        (0, "c", True),
        (1, "cut<@e", False),
    ]


def test_long_texts_are_parsed_without_truncation(spark, tmp_path):
    repeat_count = 300_000
    texts = [
        "T\n" + "prose " * repeat_count + "\nPAX: <@late>\n",
        "T\nPAX: <@first>" + "<@" * repeat_count + "\n",
        "T\n" + "Q: " * repeat_count,
        "T\nPAX: " + "".join(f"<@{n}>" for n in range(20_000)) + "\n",
    ]
    mentions_df = run_query_on_texts(spark, tmp_path, queries.report_mentions, texts)
    assert to_sorted_tuples(mentions_df.groupBy("backblast_id").count()) == [
        (0, 1),
        (1, 1),
        (3, 20_000),
    ]


def test_untagged_names_match_within_edit_distance_one(spark, tmp_path):
    names = {
        "a": "Gasket",
        "b": "Basket (Metro)",
        "c": "Ladle 💪",
        "d": "Turnip",
        "e": "turnip ",
    }
    members = [
        account(member_id, display_name=name) for member_id, name in names.items()
    ]
    long_token = "x" * 100_000
    text = (
        f"T\nPAX: @gasket, *Casket* <@a> ladle 🙂, Turnip, and, Gaksët, {long_token}\n"
    )
    matches_df = run_query_on_texts(
        spark, tmp_path, queries.untagged_name_matching, [text], member_list=members
    )
    assert to_sorted_tuples(matches_df.drop("backblast_id")) == [
        ("casket", 1, 2, None),
        ("gaksët", None, 0, None),
        ("gasket", 0, 1, "a"),
        ("ladle 🙂", 1, 1, "c"),
        ("turnip", 0, 2, None),
        (long_token, None, 0, None),
    ]
