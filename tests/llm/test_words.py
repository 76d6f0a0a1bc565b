"""Test word splitting, batch slicing and word lookup against plain Python results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import batches
from muster.llm.words import LETTER_OR_DIGIT, NOT_SPACE, WordHashTable, find_words


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZ9 \n.É💪\0"), min_size=1))
def test_find_words_matches_regex_reference(texts):
    patterns = [
        (NOT_SPACE, rb"[^\x20\x09-\x0D]+"),
        (LETTER_OR_DIGIT, rb"[0-9a-z\x80-\xFF]+"),
    ]
    for word_bytes, pattern in patterns:
        words = find_words(pa.array(["sliced away", *texts])[1:], word_bytes)
        actual = [
            words.values[start:end].to_pylist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert actual == [re.findall(pattern, text.encode().lower()) for text in texts]


def test_word_hash_table_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        "muster.llm.words.hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    words = pa.array([b"%d" % number for number in range(300)], pa.large_binary())
    table = WordHashTable(pa.int64())
    for start in range(0, 200, 40):
        table.add(words[start : start + 40], pa.array(range(start, start + 40)))
    actual = table.get(
        words, otherwise=lambda missing_words: pa.array([-1] * len(missing_words))
    )
    assert actual.to_pylist() == [*range(200), *[-1] * 100]


def test_slices_cover_all_texts_and_split_at_size_limit(monkeypatch):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 10)
    texts = pa.array(["1234", "", "123456", "x" * 50, "1", "2"])
    assert batches.slice_by_size(texts) == [slice(0, 3), slice(3, 4), slice(4, 6)]
