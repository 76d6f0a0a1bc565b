"""Pseudonyms by exact round trips. All numbers and addresses are made up or public examples."""

import random
import re

import pytest

from muster.llm import queries
from muster.llm.corpus import DOCUMENTS
from muster.llm.feistel import FeistelCipher
from muster.llm.pseudonyms import pseudonymize_text, pseudonymize, restore
from muster.session import overriding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    documents,
    with_colliding_columns,
)
from tests.support import get_initial_plan, to_sorted_tuples

KEY = b"made up for the test"
PII_SAMPLES = {
    "Ann.Ek+7@mail.example.org": "email",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ip_address",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "03/04/1984": "date",
    "29.02.1984": "date",
}


def exchanged(text, key=KEY):
    return pseudonymize_text(text, FeistelCipher(key))[0]


@pytest.mark.parametrize("size", [2, 3, 10, 49, 50, 365])
def test_a_permutation_moves_every_value_and_can_be_undone(size):
    moved = [FeistelCipher(KEY).number(value, size, "test") for value in range(size)]
    assert sorted(moved) == list(range(size))
    assert all(value != other for value, other in enumerate(moved))
    assert [
        FeistelCipher(KEY, -1).number(other, size, "test") for other in moved
    ] == list(range(size))


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_a_pseudonym_is_another_valid_value_of_the_format(value):
    def shape(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    for number in range(30):
        key, text = KEY + bytes([number]), f"é 💪 {value}."
        hidden, spans = pseudonymize_text(text, FeistelCipher(key))
        assert value not in hidden and shape(hidden) == shape(text)
        assert spans == [(PII_SAMPLES[value], 4, 4 + len(value))]
        assert pseudonymize_text(hidden, FeistelCipher(key, -1)) == (text, spans)


def test_equal_values_stay_linked_however_they_are_written():
    def digits(value):
        return re.sub(r"\D", "", exchanged(value))

    assert digits("4111111111111111") == digits("4111 1111 1111 1111")
    assert (
        digits("+1 (202) 555-0143")
        == "1" + digits("202.555.0143")
        == digits("+12025550143")
    )
    assert exchanged("ANN@EXAMPLE.ORG").lower() == exchanged("ann@example.org")
    year, _, day = exchanged("1984-02-29").split("-")
    assert re.fullmatch(
        f"[A-Z][a-z]+ {int(day)}, {year}", exchanged("February 29, 1984")
    )
    assert exchanged("29/02/1984").split("/")[::-1] == exchanged("1984-02-29").split(
        "-"
    )
    assert exchanged("1984-02-29T06:00") == exchanged("1984-02-29") + "T06:00"
    assert exchanged("1984-02-29") != exchanged("1984-02-29", KEY + b"!")


def test_values_that_fail_validation_stay():
    text = "4111111111111112 666-12-3456 1983-02-29 1066-10-14 256.1.1.1 1.2.3.4.5 v1.2.3.4"
    text += " DE88370400440532013000 a4111111111111111 0.4111111111111111 01.2.3.4 12345 @home"
    assert pseudonymize_text(text, FeistelCipher(KEY)) == (text, [])


@pytest.mark.parametrize(
    ("around", "value"),
    [
        ("order 2020 {}", "4111 1111 1111 1111"),
        ("{} 100 EUR", "ES91 2100 0418 4502 0005 1332"),
        ("{} 2020 2021 12", "BE68 5390 0754 7034"),
    ],
)
def test_numbers_beside_a_value_do_not_hide_it(around, value):
    assert exchanged(around.format(value)) == around.format(exchanged(value))
    assert exchanged(value) != value


def test_crowded_values_come_back_exactly(spark):
    chance = random.Random(1)
    words = [
        *PII_SAMPLES,
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "May 1, 2001",
        "2020",
        "7",
    ]
    texts = [" ".join(chance.choices(words, k=20)) for _ in range(300)]
    hidden = pseudonymize(documents(spark, texts), KEY)
    assert collect_by_doc_id(restore(hidden, KEY), "text") == texts


def test_odd_rows_come_back_exactly(spark):
    everything = " and ".join(
        [*PII_SAMPLES, "May 1, 2001", "30 September 1999", "éva@example.org"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "1 2 " * 100_000 + everything,
        everything,
        everything,
        everything,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None]
    rows = with_colliding_columns(documents(spark, texts, ids))
    hidden = pseudonymize(rows, KEY)
    assert collect_by_doc_id(hidden, "text")[: len(EDGE_CASE_TEXTS)] == EDGE_CASE_TEXTS
    assert list(map(len, collect_by_doc_id(hidden, "pseudonyms")))[-5:] == [
        0,
        *[len(PII_SAMPLES) + 3] * 4,
    ]
    assert to_sorted_tuples(restore(hidden, KEY)) == to_sorted_tuples(rows)
    assert_colliding_columns_preserved(hidden)
    assert (
        "Exchange" not in get_initial_plan(hidden)
        and pseudonymize(rows.limit(0), KEY).isEmpty()
    )
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(rows, b"short")


def test_the_sample_keeps_no_address_and_comes_back(spark, sample_dir):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.pseudonymized_documents(spark, sample_dir)
    with overriding(spark, {queries.PSEUDONYM_KEY_CONF: KEY.decode()}):
        hidden = queries.pseudonymized_documents(spark, sample_dir)
    texts = collect_by_doc_id(DOCUMENTS.read(spark, sample_dir), "text")
    personal = re.compile(r"\S+@\S+\w|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+")
    before, after = (
        personal.findall("\n".join(some))
        for some in (texts, collect_by_doc_id(hidden, "text"))
    )
    assert before and len(before) == len(after) and not set(before) & set(after)
    assert collect_by_doc_id(restore(hidden, KEY), "text") == texts
