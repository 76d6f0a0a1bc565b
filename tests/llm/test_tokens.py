"""Test pre-token encoding and token counts against the tokenizer libraries' full-text output."""

import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from muster.llm import queries
from muster.llm.corpus import DOCUMENTS
from muster.llm.encoders import TOKEN_DTYPE, JsonEncoder, load_encoder
from muster.llm.token_counts import count_tokens, build_token_length_cache
from muster.llm.words import WordHashTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    documents,
    with_colliding_columns,
)
from tests.support import get_initial_plan, to_sorted_tuples

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def library(file):
    """Return a reference function that encodes text to ids with the tokenizer's own library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    if file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_via_pre_tokens(encoder, texts):
    pre_tokens = encoder.pre_tokens(pa.array(texts))
    distinct, indices = pre_tokens.distinct()
    ids = encoder.encode(distinct).take(indices).to_pylist()
    bounds = zip(pre_tokens.bounds, pre_tokens.bounds[1:])
    return [
        np.frombuffer(b"".join(ids[start:end]), TOKEN_DTYPE).tolist()
        for start, end in bounds
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_pre_token_encoding_matches_full_text_encoding(monkeypatch, file):
    monkeypatch.setattr("muster.llm.encoders._CACHE_BYTES", 200_000)
    fragments = [*"   \n\r\t\x0b\x0c.,;!?'<>|)*/-1aeZsΣİé▁💪\xa0\u3000\u0301\x85\0"]
    fragments += ["the", "'ll", "<s>", "<|endoftext|>", "    ", "ing", "日本"]
    rng = random.Random(1)
    encoder = load_encoder(file)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
        ]
        texts += EDGE_CASE_TEXTS[1:]
        assert encode_via_pre_tokens(encoder, texts) == list(map(library(file), texts))


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[2]).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "One line.\nAnd another"
    expected = (
        Tokenizer.from_str(config_json).encode(text, add_special_tokens=False).ids
    )
    assert encode_via_pre_tokens(JsonEncoder(config_json.encode()), [text, ""]) == [
        expected,
        [],
    ]


def test_count_tokens_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "again and again " * 200_000, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 99, 99, None]
    df = with_colliding_columns(documents(spark, texts, ids), "n_tokens")
    counts_df = count_tokens(df, load_encoder(TOKENIZER_FILES[0]))
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(library(TOKENIZER_FILES[0])(text or "")) for text in texts
    ]
    assert_colliding_columns_preserved(counts_df)
    assert count_tokens(df.limit(0), load_encoder(TOKENIZER_FILES[0])).isEmpty()


def test_broadcast_cache_is_bounded_and_checked_first(spark):
    df = documents(spark, ["the the the the cat cat sat"])
    encoder = load_encoder(TOKENIZER_FILES[0])
    assert len(build_token_length_cache(df, encoder, entries=2)) == 2
    fake_cache = WordHashTable(pa.int32())
    fake_cache.add(pa.array([b" the"], pa.large_binary()), pa.array([100], pa.int32()))
    assert count_tokens(df, encoder, fake_cache).first().n_tokens == 403


def test_sample_token_counts_are_exact_and_need_no_shuffle(spark, sample_dir):
    counts_df = queries.token_counts(spark, sample_dir)
    documents = to_sorted_tuples(
        DOCUMENTS.read(spark, sample_dir).select("doc_id", "text")
    )
    lengths = [
        (doc_id, len(text.encode()), len(library(TOKENIZER_FILES[0])(text)))
        for doc_id, text in documents
    ]
    assert to_sorted_tuples(counts_df) == [(*row, row[2] > 4096) for row in lengths]
    assert "Exchange" not in get_initial_plan(counts_df)
