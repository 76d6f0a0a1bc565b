"""End-to-end tests for the corpus pipeline. The toxic text and the access key are synthetic."""

import random

import numpy as np
import pytest

import corpus_pipeline
from muster.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from muster.llm.credentials import REDACTION_MARK
from muster.llm.decontamination import GAP_MARK
from muster.llm.queries import PACKING_TOKENIZER
from muster.sources.scratch import materialize
from tests.llm.support import documents, generate_text, with_colliding_columns
from tests.llm.test_tokens import library
from tests.support import make_df, to_sorted_tuples

RNG = random.Random(1)
CLEAN_TEXTS = [generate_text(RNG, 60) for _ in range(120)]
PASSAGE = " ".join(f"question{n}" for n in range(15))
KEY = "AKIA" + "EXAMPLE0" * 2
FIRST, SECOND, THIRD = (generate_text(RNG, 900) for _ in range(3))
TEXTS = {
    **dict(enumerate(CLEAN_TEXTS)),
    **{200 + n: f"{generate_text(RNG, 60)} you nitwit" for n in range(40)},
    300: f"{FIRST} you nitwit",
    301: FIRST,
    302: FIRST.upper(),
    303: f"{SECOND} {PASSAGE} {KEY}",
    304: PASSAGE,
    305: None,
    306: "",
    None: THIRD,
}
EXPECTED_TEXTS = {
    **dict(enumerate(CLEAN_TEXTS)),
    301: FIRST,
    303: f"{SECOND} {GAP_MARK} {REDACTION_MARK}",
    305: None,
    None: THIRD,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id in TEXTS if doc_id and doc_id < 300
    ]
    DOCUMENTS.write(
        documents(spark, [*TEXTS.values(), *CLEAN_TEXTS], [*TEXTS, *range(120)]),
        data_dir,
    )
    LABELS.write(make_df(spark, labels, "doc_id bigint, toxic int"), data_dir)
    BENCHMARK.write(make_df(spark, [("q1", PASSAGE)], BENCHMARK.schema), data_dir)
    return data_dir


def test_each_stage_processes_previous_stage_output(spark, corpus):
    documents = with_colliding_columns(
        DOCUMENTS.read(spark, corpus), "toxicity", "fingerprint", "spans"
    )
    input_dtypes = documents.dtypes
    dropped_by_stage = []
    previous_ids = set(TEXTS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = materialize(stage(spark, documents, corpus))
        assert documents.dtypes == input_dtypes
        remaining_ids = {row.doc_id for row in documents.select("doc_id").collect()}
        dropped_by_stage.append(previous_ids - remaining_ids)
        previous_ids = remaining_ids
    assert dropped_by_stage == [{*range(200, 240), 300}, {302, 306}, {304}, set()]
    assert to_sorted_tuples(documents.select("doc_id", "text")) == list(
        EXPECTED_TEXTS.items()
    )


def test_sequences_match_tokenized_cleaned_texts(spark, corpus):
    pieces = []
    for row in corpus_pipeline.run(spark, corpus).collect():
        pieces += zip(
            row.doc_ids, row.starts, np.split(row.input_ids, np.cumsum(row.lengths))
        )
    pieces.sort(key=lambda piece: (list(EXPECTED_TEXTS).index(piece[0]), piece[1]))
    actual = np.concatenate([token_ids for *_, token_ids in pieces])
    encode = library(PACKING_TOKENIZER)
    assert actual.tolist() == [
        token for text in EXPECTED_TEXTS.values() for token in [*encode(text or ""), 2]
    ]


def test_empty_corpus_produces_no_sequences(spark, corpus, out):
    for source in (DOCUMENTS, LABELS, BENCHMARK):
        source.write(source.read(spark, corpus).limit(0), out)
    assert corpus_pipeline.run(spark, out).isEmpty()
