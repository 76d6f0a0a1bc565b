"""Secret scans. Every key, password and address here is made up for the test."""

import random
import re
from hashlib import sha256

from muster.llm import queries
from muster.llm.corpus import DOCUMENTS
from muster.llm.credentials import REDACTION_MARK, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    documents,
    with_colliding_columns,
)
from tests.support import get_initial_plan, recording_plans, to_sorted_tuples

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
OPAQUE = "Made/Up+4Test" * 3
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_strong_spans(text):
    found = [
        (kind, *match.span())
        for kind, (pattern, group, shortest) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= shortest
    ]
    return sorted(found, key=lambda span: span[1])


def test_strong_parts_agree_with_plain_patterns(spark, sample_dir, tmp_path):
    chance = random.Random(1)
    pieces = [
        *"=: \"'\n💪éKſ",
        "Token",
        "api_key",
        "ſecret",
        "AKIA",
        "a1",
        ACCESS,
        HEX[:23],
        "pwd",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(chance.choices(pieces, k=40)) for _ in range(1500)),
    ]
    texts += [
        "token: token: abcdefgh",
        *collect_by_doc_id(DOCUMENTS.read(spark, sample_dir), "text"),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = to_sorted_tuples(queries.secret_spans(spark, str(tmp_path)))
    assert len(found) == len(texts)
    for (_, *counts, digest, listed), text in zip(found, texts):
        spans = [":".join(map(str, span)) for span in find_strong_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in spans) for kind in STRONG_PATTERNS
        ]
        assert digest == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in listed.split(",") if span.split(":")[0] in STRONG_PATTERNS
        ] == spans


def test_an_assignment_is_reported_whole_and_only_its_value_is_masked(spark):
    rows = documents(spark, [f'💪 Token = "{HEX}" secret=short'])
    (parts,) = collect_by_doc_id(find_secrets(rows), "secrets")
    spans = [(p["kind"], p["start"], p["end"]) for p in parts]
    assert spans == [("assign", 2, 43), ("hex", 11, 43)]
    assert collect_by_doc_id(redact_secrets(rows), "text") == [
        f'💪 Token = "{REDACTION_MARK}" secret=short'
    ]


def test_weak_parts_need_a_complement_nearby(spark):
    cases = {
        f"a checksum {OPAQUE} alone": [],
        "user=ann at https://db.example.org/x": [],
        f"pwd=hunter2 {OPAQUE}": [],
        f"{ACCESS} {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        f"{OPAQUE}{' ' * 200}{ACCESS}": [("opaque", OPAQUE), ("access", ACCESS)],
        f"{OPAQUE}{' ' * 201}{ACCESS}": [("access", ACCESS)],
        f"{ACCESS}{'💪' * 200}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        f"{ACCESS}\r\n \r\n{OPAQUE}": [("access", ACCESS)],
        "[first]\nuser=ann\n[second]\npwd=hunter2": [],
        "Host=db.example.org:5432;UID=ann;Pwd=hu!r2": [
            ("host", "db.example.org:5432"),
            ("account", "ann"),
            ("passcode", "hu!r2"),
        ],
        "redis://ann:pw@example.org/0": [
            ("url", "redis://ann:pw@example.org/0"),
            ("url_password", "pw"),
        ],
        f"see https://api.example.org/v1. Key {HEX}": [
            ("url", "https://api.example.org/v1"),
            ("hex", HEX),
        ],
    }
    found = collect_by_doc_id(find_secrets(documents(spark, list(cases))), "secrets")
    for (text, expected), parts in zip(cases.items(), found):
        assert [
            (p["kind"], text[p["start"] : p["end"]]) for p in parts
        ] == expected, text


def test_redaction_of_odd_rows_runs_no_python(spark):
    leaky = f'\ufeff💪 token = "x{HEX}" and {ACCESS}\ufeff.'
    many = f"user=ann pwd=hunter2 é {HEX}\n" * 5000
    texts = [*EDGE_CASE_TEXTS, many, leaky, leaky, "same id", ACCESS]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, 50, None]
    rows = with_colliding_columns(
        documents(spark, texts, ids), "secrets", "start", "kind", "hex"
    )
    with recording_plans() as plans:
        redacted = redact_secrets(rows)
    assert not any(
        re.search("Python|Pandas|Arrow", plan)
        for plan in [*plans, get_initial_plan(redacted)]
    )

    def masked(text):
        return text and re.sub(
            f"x?{HEX}|{ACCESS}|(?<==)(ann|hunter2)", REDACTION_MARK, text
        )

    expected = documents(spark, list(map(masked, texts)), ids)
    assert to_sorted_tuples(redacted.select(expected.columns)) == to_sorted_tuples(
        expected
    )
    assert redacted.dtypes == rows.dtypes
    assert_colliding_columns_preserved(find_secrets(rows.limit(1)))
    assert redact_secrets(rows.limit(0)).isEmpty()
