"""Licence scans. The copyright holders and the house licence are made up."""

import textwrap
from pathlib import Path

import pyarrow as pa
import pytest

from muster.llm import queries
from muster.llm.corpus import DOCUMENTS
from muster.llm.known_licenses import LONG_TEXT_DIGESTS, iter_license_texts
from muster.llm.licenses import (
    canonical_digests,
    build_catalogue,
    build_default_catalogue,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_colliding_columns,
)
from tests.support import make_df, to_sorted_tuples

MIT = next(text for name, text in iter_license_texts() if name == "MIT")
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def digest(text):
    return canonical_digests(pa.array([text]))[0]["digest"].as_py()


@pytest.mark.parametrize(
    "variant",
    [
        MIT.upper(),
        MIT.replace('"', "“").replace("\n", "\r\n").replace(",", " —"),
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        f"Copyright (c) 2019-2021 Ann Ek\nAll rights reserved.\n© Bo Ltd\n{MIT}",
        textwrap.indent(textwrap.fill(MIT, 10, break_long_words=False), " * "),
    ],
    ids=["case", "punctuation", "spelling", "copyright", "layout"],
)
def test_what_has_no_legal_meaning_leaves_the_digest_alone(variant):
    assert digest(variant) == digest(MIT)


def test_other_words_change_the_digest():
    assert digest(MIT.replace("without restriction", "with restriction")) != digest(MIT)
    assert digest("version 2") != digest("version 3")
    assert digest("the copyright\n * owner") == digest("The Copyright Holder")


def test_terms_on_a_copyright_line_count():
    holder = "// Copyright (c) 2020 Ann Ek, Inc."
    notice = "Licensed under the MIT License."
    assert digest(f"{holder} All rights reserved. {notice}") == digest(notice)
    assert digest(f"{holder} This file is {notice}") == digest(f"This file is {notice}")
    assert digest(" ".join([holder, *MIT.split()])) == digest(MIT)
    assert digest(f"{holder} Not {notice}") != digest(notice)
    assert digest(f"{holder} Permission to use ends in 2021.\n{MIT}") != digest(MIT)


def test_no_wording_belongs_to_two_licences():
    names, texts = zip(*iter_license_texts())
    digests = canonical_digests(pa.array(texts)).field("digest").to_pylist()
    assert len(set(zip(digests, names))) == len(set(digests))


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.exists(), reason="needs the system's licence texts"
)
def test_the_digests_of_long_licences_are_current():
    present = {
        digest(file.read_text("utf-8")) for file in SYSTEM_LICENSES_DIR.iterdir()
    }
    assert set(LONG_TEXT_DIGESTS.values()) <= present


def test_entire_texts_lines_and_paragraphs_match(spark):
    header = next(text for name, text in iter_license_texts() if name == "GPL-3.0")
    cases = {
        f"The MIT License (MIT)\n\nCopyright 2020 Ann\n{MIT}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        f"{MIT} Not for evil.": (None, [], None),
        f"{textwrap.indent(header, '# ')}#\nimport os": (None, ["GPL-3.0"], "copyleft"),
        "It is not released under the MIT License.": (None, [], None),
        "text\n" * 200_000
        + "Released under the MIT licence\nLicensed under CC BY-NC 4.0.": (
            None,
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, [], None)),
    }
    ids = [*range(len(cases) - 1), None]
    rows = with_colliding_columns(
        documents(spark, list(cases) * 2, ids * 2), "digest", "license", "terms"
    )
    found = scan_licenses(rows, build_default_catalogue(spark))
    assert [row[2:] for row in to_sorted_tuples(found)] == list(cases.values())
    assert scan_licenses(rows.limit(0), build_default_catalogue(spark)).isEmpty()


def test_a_catalogue_of_ones_own_that_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("muster.llm.licenses._BROADCAST_ROWS", 0)
    own = [("House", "restricted", "Ask us first."), ("Blank", "permissive", None)]
    catalogue = build_catalogue(
        make_df(spark, own, "license string, terms string, text string")
    )
    found = scan_licenses(documents(spark, ["ASK US\nFIRST", "", MIT]), catalogue)
    assert collect_by_doc_id(found, "license") == ["House", None, None]


def test_the_notices_of_the_sample(spark, sample_dir):
    lines = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    texts = collect_by_doc_id(DOCUMENTS.read(spark, sample_dir), "text")
    expected = [
        [lines[line] for line in lines if line in text.split("\n")] for text in texts
    ]
    assert any(expected)
    assert (
        collect_by_doc_id(queries.document_licenses(spark, sample_dir), "notices")
        == expected
    )
