"""License detection by canonical digest.

Texts are normalized by lowercasing, stripping punctuation, formatting and copyright lines, and
standardizing spelling variants. The SHA-256 of the result is hash-joined to the digests of known
licenses. Matching is exact, so a license with one word changed does not match the original. A
notice inside a document is detected if it spans a whole line or paragraph.
"""

import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, max_by

from muster.llm.batches import map_texts
from muster.llm.known_licenses import (
    LICENSES,
    LONG_TEXT_DIGESTS,
    TERMS,
    iter_license_texts,
)
from muster.operators.grouping import summarize
from muster.operators.joins import skew_join

# Maps equivalent spellings to a canonical form, based on the SPDX matching guidelines.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub licence": "sublicense",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "willful": "wilful",
    "&": " and ",
    "©": " c ",
}

_BROADCAST_ROWS = 200_000
_VARIANT_PATTERN = "|".join(variant.replace(" ", r"\W+") for variant in SPELLINGS)
# Matches the start of a notice or short license. A copyright statement ends here or at end of line.
_TERMS_START_PATTERN = (
    r"\b(?:(?:this \w+ is )?(?:not )?(?:licen[sc]ed|released|distributed|published|available) under"
    r"|spdx-license-identifier|permission (?:is hereby|to use)|redistribution and use)\b"
)
_COPYRIGHT_PATTERN = (
    r"(?m)^[^\pL\pN\n]*(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4}).*?"
    rf"(?:({_TERMS_START_PATTERN})|$(?:\n[^\pL\pN\n]*all rights reserved[^\pL\pN\n]*$)?)"
)
_PUNCTUATION_TO_SPACES = re.sub(rb"[^0-9a-z\n\x80-\xFF]", b" ", bytes(range(256)))
_DIGESTS_SCHEMA = "digest string, parts array<string>"
_DIGESTS_TYPE = pa.struct({"digest": pa.string(), "parts": pa.list_(pa.string())})


def canonical_digests(texts: pa.Array) -> pa.Array:
    """Return each text's canonical ``digest``, with its line and paragraph digests as ``parts``."""
    lowered = pc.utf8_lower(texts)
    lowered = pc.replace_substring_regex(lowered, _COPYRIGHT_PATTERN, r"\1")
    has_variant = np.asarray(pc.match_substring_regex(lowered, _VARIANT_PATTERN))
    normalized = [
        _normalize_spelling(text) for text in lowered.filter(has_variant).to_pylist()
    ]
    lowered = pc.replace_with_mask(
        lowered, has_variant, pa.array(normalized, lowered.type)
    )
    cleaned = pc.replace_substring_regex(lowered, r"[^\pL\pN\x00-\x7F]", " ").cast(
        pa.binary()
    )
    digests = []
    for text in cleaned.to_numpy(zero_copy_only=False):
        lines = [
            b" ".join(line.split())
            for line in text.translate(_PUNCTUATION_TO_SPACES).split(b"\n")
        ]
        paragraphs = [
            b" ".join(group) for has_words, group in groupby(lines, bool) if has_words
        ]
        parts = [sha256(part).hexdigest() for part in {*lines, *paragraphs} if part]
        digests.append((sha256(b" ".join(paragraphs)).hexdigest(), sorted(parts)))
    return pa.array(digests, _DIGESTS_TYPE)


def _normalize_spelling(text: str) -> str:
    def replace_variant(match: re.Match) -> str:
        return SPELLINGS[re.sub(r"\b\W+\b", " ", match[0])]

    return re.sub(_VARIANT_PATTERN, replace_variant, text)


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build the catalogue of built-in licenses, with ``digest``, ``license`` and ``terms``."""
    names, texts = zip(*iter_license_texts())
    digests = canonical_digests(pa.array(texts)).field("digest").to_pylist()
    by_digest = dict(zip(digests, names)) | {
        digest: name for name, digest in LONG_TEXT_DIGESTS.items()
    }
    columns = [
        list(by_digest),
        list(by_digest.values()),
        [LICENSES[name][0] for name in by_digest.values()],
    ]
    return spark.createDataFrame(pa.table(columns, ["digest", "license", "terms"]))


def build_catalogue(licenses: DataFrame) -> DataFrame:
    """Build a catalogue from rows of ``license``, ``terms`` and ``text``, skipping blank texts."""
    digests = map_texts(licenses.sparkSession, canonical_digests, _DIGESTS_SCHEMA)
    hashed = licenses.select(digests.alias("digests"), "license", "terms")
    return hashed.filter("size(digests.parts) > 0").select(
        "digests.digest", "license", "terms"
    )


def scan_licenses(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each document's canonical ``digest`` and its matches in the license catalogue.

    ``license`` is the license matching the full text (the first by name if several do), or null.
    ``notices`` is the sorted list of licenses matching the full text or any line or paragraph, and
    ``terms`` is the most restrictive of their `TERMS`, or null. Texts that are null, empty or have
    no words share one digest and match nothing. Long texts are not truncated. Rows are deduplicated
    by ``doc_id`` (including null) and digest. Other columns are ignored, and empty input returns
    no rows.
    """
    digests = map_texts(documents.sparkSession, canonical_digests, _DIGESTS_SCHEMA)
    candidates = documents.select("doc_id", digests.alias("text")).selectExpr(
        "doc_id",
        "text.digest AS whole",
        "explode(array_append(text.parts, text.digest)) AS digest",
    )
    catalogue = catalogue.select("digest", "license", "terms")
    join_hint = "broadcast" if catalogue.count() <= _BROADCAST_ROWS else "shuffle_hash"
    matched = skew_join(candidates, catalogue.hint(join_hint), ["digest"])
    restrictiveness = array_position(lit(list(TERMS)), col("terms"))
    return summarize(
        matched.filter("digest = whole OR license IS NOT NULL"),
        ["doc_id", "whole"],
        license="min(license) FILTER (WHERE digest = whole)",
        notices="sort_array(collect_set(license))",
        terms=max_by("terms", restrictiveness),
    ).withColumnRenamed("whole", "digest")
