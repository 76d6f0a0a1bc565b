"""Benchmark leaks against the comparison of all windows."""

import math
import random
import re

import pytest

from muster.llm.decontamination import GAP_MARK, Decontaminator
from muster.llm.suffix_automaton import Pattern, SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df, get_initial_plan, to_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def make_ngrams(words, width):
    return [tuple(words[at : at + width]) for at in range(len(words) - width + 1)]


def brute_force_contamination(text, items, min_words, coverage):
    words = tokenize_words(text)
    hit = set()
    leaked = set()
    for number, item in items:
        if width := min(min_words, math.ceil(coverage * len(tokenize_words(item)))):
            windows = set(make_ngrams(tokenize_words(item), width))
            starts = [
                at for at, own in enumerate(make_ngrams(words, width)) if own in windows
            ]
            hit.update(at + step for at in starts for step in range(width))
            leaked.update(str(number) for _ in starts if number is not None)
    return len(words), len(hit), sorted(leaked)


def test_the_automaton_tracks_the_longest_match():
    chance = random.Random(1)
    sequences = [chance.choices(range(3), k=chance.randint(1, 12)) for _ in range(30)]
    automaton = SuffixAutomaton([Pattern(words, 1) for words in sequences])
    known = {
        part
        for words in sequences
        for n in range(1, 13)
        for part in make_ngrams(words, n)
    }
    stream = chance.choices(range(3), k=500)
    assert [length for _, length, _ in automaton.scan(stream)] == [
        max(
            n
            for n in range(1, min(end, 12) + 1)
            if tuple(stream[end - n : end]) in known
        )
        for end in range(1, 501)
    ]
    assert len(automaton) <= 2 * sum(map(len, sequences))


@pytest.mark.parametrize(("coverage", "automaton_bytes"), [(1.0, 1 << 20), (0.75, 400)])
def test_leaks_are_exact_with_one_automaton_or_several(
    spark, coverage, automaton_bytes
):
    chance = random.Random(2)

    def some(words):
        gaps = chance.choices([" ", "-", ",\n"], k=words)
        return "".join(chance.choice("aAbcé") + gap for gap in gaps)

    items = [(number % 25, some(chance.randint(3, 14))) for number in range(30)]
    items += [(None, "b b"), (40, None), (41, "..."), (42, "ONE"), (42, "ONE")]
    texts = [*EDGE_CASE_TEXTS, *(f"{some(n)} z {some(9)}" for n in range(60))]
    finder = Decontaminator(6, coverage, automaton_bytes=automaton_bytes)
    rows = with_colliding_columns(
        documents(spark, texts * 2, [*range(1, len(texts)), None] * 2), "n_hit"
    )
    found = finder.find(rows, make_df(spark, items, ITEM_SCHEMA))
    assert [
        row[1:]
        for row in to_sorted_tuples(
            found.select("doc_id", "n_words", "n_hit", "item_ids")
        )
    ] == [
        brute_force_contamination(text, items, 6, coverage)
        for text in texts
        for _ in range(2)
    ]
    assert_colliding_columns_preserved(found)


def test_passages_are_cut_and_clean_texts_left_alone(spark):
    passage, other = (" ".join(f"{letter}{n}" for n in range(12)) for letter in "pq")
    padding = generate_text(random.Random(3), 400_000)
    texts = [
        f"💪 {other[:17]} {passage.upper()} {other[18:]} 💪",
        f"{padding} {passage}.",
        f"only {passage}",
        passage[:26],
        None,
        "",
    ]
    benchmark = make_df(spark, [(1, passage), (2, other)], ITEM_SCHEMA)
    rows = with_colliding_columns(documents(spark, texts), "spans")
    cleaned = Decontaminator().clean(rows, benchmark)
    expected = {
        0: texts[0].replace(passage.upper(), GAP_MARK),
        1: f"{padding} {GAP_MARK}.",
    }
    expected |= {3: texts[3], 4: None, 5: ""}
    assert to_sorted_tuples(cleaned.select("doc_id", "text", "n_chars")) == [
        (number, text, None if text is None else len(text))
        for number, text in expected.items()
    ]
    assert cleaned.dtypes == rows.dtypes and "Exchange" not in get_initial_plan(cleaned)
    assert get_initial_plan(cleaned).count("ArrowEvalPython") == 1
    assert Decontaminator().find(cleaned, benchmark).filter("n_hit > 0").isEmpty()
    assert Decontaminator().find(rows, benchmark).first().longest_match == 12


def test_empty_tables(spark):
    rows = documents(spark, ["a b", None])
    benchmark = make_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert Decontaminator().clean(rows, benchmark.limit(0)).count() == 2
    assert Decontaminator().clean(rows.limit(0), benchmark).isEmpty()
