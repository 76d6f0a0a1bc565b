"""Packing, against a linear first fit and by putting the documents together again."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from muster.llm import queries
from muster.llm.corpus import DOCUMENTS
from muster.llm.encoders import load_encoder
from muster.llm.packing import Packer, first_fit
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_tokens import library
from tests.support import make_df, to_sorted_tuples

TOKENIZER_FILE = queries.PACKING_TOKENIZER


@pytest.mark.parametrize("count", [0, 1, 2, 64, 500])
def test_the_tournament_tree_finds_the_first_bin_with_room(count):
    lengths = random.Random(count).choices(range(1, 41), k=count)
    used, expected = [0] * count, []
    for length in lengths:
        chosen = next(
            number for number, filled in enumerate(used) if filled + length <= 40
        )
        expected.append((chosen, used[chosen]))
        used[chosen] += length
    assert list(zip(*first_fit(lengths, 40))) == expected


def test_long_pieces_go_first_and_ties_by_id(spark):
    lengths = {1: 3, 2: 7, 3: 3, 4: 6, 5: 10}
    rows = [(number, 0, length, "old") for number, length in lengths.items()]
    pieces = make_df(
        spark, rows, "doc_id bigint, start bigint, length bigint, offset string"
    )
    placed = Packer(capacity=10).place(with_colliding_columns(pieces), groups=1)
    places = to_sorted_tuples(placed.select("doc_id", "sequence_id", "offset"))
    assert places == [(1, 1, 7), (2, 1, 0), (3, 2, 6), (4, 2, 0), (5, 0, 0)]
    assert_colliding_columns_preserved(placed)


def test_sequences_give_every_document_back(spark):
    chance = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 99,
        "a " * 100,
        *(generate_text(chance, n) for n in range(80)),
    ]
    ids = [None, *range(1, len(texts))]
    rows = with_colliding_columns(
        documents(spark, [*texts, texts[3]], [*ids, 3]), "start", "length", "ids"
    )
    packer = Packer(capacity=100, pad_token=49_999, group_bytes=8000)
    sequences = packer.sequences(rows, load_encoder(TOKENIZER_FILE)).collect()
    found = []
    for row in sequences:
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert row.input_ids[row.n_tokens :] == [49_999] * padding
        parts = np.split(row.input_ids[: row.n_tokens], np.cumsum(row.lengths)[:-1])
        found += [
            (str(d), s, part.tolist())
            for d, s, part in zip(row.doc_ids, row.starts, parts)
        ]
    whole = [
        (n, [*library(TOKENIZER_FILE)(text or ""), 2])
        for n, text in zip([*ids, 3], [*texts, texts[3]])
    ]
    assert sorted(found) == sorted(
        (str(n), at, own[at : at + 100])
        for n, own in whole
        for at in range(0, len(own), 100)
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    again = packer.sequences(
        rows.repartition(5), load_encoder(TOKENIZER_FILE)
    ).collect()
    assert sorted(again) == sorted(sequences)
    assert packer.sequences(rows.limit(0), load_encoder(TOKENIZER_FILE)).isEmpty()


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_rows_that_share_an_id_crowd_no_group(spark, crowded_id):
    texts = (
        ["the same again"] * 9000
        + [f"number {n}" for n in range(1000, 2000)]
        + [None] * 2
    )
    ids = [crowded_id] * len(texts)
    rows = with_colliding_columns(
        documents(spark, [*texts, "alone"], [*ids, 1]), "salt"
    )
    placed = (
        Packer()
        .place(Packer().cut(rows, load_encoder(TOKENIZER_FILE)), groups=20)
        .collect()
    )
    assert Counter(row.doc_id for row in placed) == {crowded_id: len(texts), 1: 1}
    assert (
        max(Counter(row.sequence_id % 20 for row in placed).values())
        < 1.2 * len(texts) / 20
    )


def test_the_sample_is_packed_whole_and_tightly(spark, sample_dir):
    texts = to_sorted_tuples(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text"))
    ids = {
        number: np.array([*library(TOKENIZER_FILE)(text), 2], "<u4")
        for number, text in texts
    }
    taken, filled = defaultdict(int), defaultdict(int)
    for row in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        assert (row.doc_tokens, row.offset) == (
            len(ids[row.doc_id]),
            filled[row.sequence_id],
        )
        taken[row.doc_id] += row.length
        filled[row.sequence_id] += row.length
    assert taken == {number: len(tokens) for number, tokens in ids.items()}
    assert max(filled.values()) == 4096 and sum(filled.values()) > 0.99 * 4096 * len(
        filled
    )
