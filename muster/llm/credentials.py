"""Secret scans that link the parts of a credential, with built-in functions only.

A credential has up to three parts: who logs in, with what secret, and where. Some parts give
themselves away and are always reported. The others look like any user name, checksum or link, and
are reported only if a complementary part stands close by in the same scope: a secret needs an
identifier or an endpoint, and those need a secret. Blank lines and ``[section]`` headings end a
scope.

Texts are searched once, where they lie. Only the positions of what was found are joined.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from muster.llm.corpus import row_key, unique_column_name, sanitized_text
from muster.llm.spans import replace_spans
from muster.operators.grouping import summarize
from muster.operators.partitioning import prevent_large_broadcast
from muster.sources.scratch import materialize

REDACTION_MARK = "[REDACTED]"
# The most characters between two parts of one credential.
MAX_PAIR_DISTANCE = 200


class CredentialRule(NamedTuple):
    """A kind of part. Its value is the pattern's ``group``, which must end where the match does.

    Its span is that value or, ``with_name``, the whole match. ``min_length`` applies to the value.
    Only a text with one of the ``signs`` can have such a part to report, so no other is searched.
    """

    kind: str
    role: str
    is_weak: bool
    signs: tuple[str, ...]
    pattern: str
    group: int = 0
    min_length: int = 1
    with_name: bool = False


def _assignment_pattern(names: str, value: str) -> str:
    """A ``value`` given to one of ``names``. The rare sign is found first, and the name after."""
    name = rf"""(?<![a-z])(?:{names})["']?\x20{{0,16}}"""
    return rf"""(?i)[:=](?<={name}[:=])\x20*["']?({value})"""


_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCOUNT_PATTERN = _assignment_pattern(
    "user(?:_?name)?|login|uid|(?:client|key|app)_?id", r"[\w.@-]+"
)
_PASSCODE_PATTERN = _assignment_pattern(
    "pass(?:word|wd|phrase)?|pwd|pin|secret", r"""[^\s"',;\[\]]+"""
)
_HOST_PATTERN = _assignment_pattern(
    "host(?:_?name)?|server|endpoint", r"(?!\w+://)[\w.-]*\w(?::\d+)?"
)
_URL_PATTERN = r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]*[\w/]"""
# At least 32 characters of base 64, with digits and both cases, and no part of an address.
_OPAQUE_TOKEN_PATTERN = r"(?<![\w+/:.-])(?=[\w+/-]{32})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+=*"
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        False,
        _ASSIGNMENT_OPERATORS,
        _SECRET_ASSIGNMENT_PATTERN,
        group=2,
        min_length=6,
        with_name=True,
    ),
    CredentialRule("access", "identifier", False, ("AKIA",), "AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", "secret", False, ("",), "[0-9a-f]{24,}"),
    CredentialRule(
        "account", "identifier", True, _ASSIGNMENT_OPERATORS, _ACCOUNT_PATTERN, group=1
    ),
    CredentialRule(
        "passcode",
        "secret",
        True,
        _ASSIGNMENT_OPERATORS,
        _PASSCODE_PATTERN,
        group=1,
        min_length=4,
    ),
    CredentialRule(
        "url_password",
        "secret",
        True,
        ("://",),
        r"://[^\s/:@]*:([^\s/@]+)(?=@)",
        group=1,
    ),
    CredentialRule(
        "opaque",
        "secret",
        True,
        (*_ASSIGNMENT_OPERATORS, "AKIA"),
        _OPAQUE_TOKEN_PATTERN,
    ),
    CredentialRule("url", "endpoint", True, ("://",), _URL_PATTERN),
    CredentialRule(
        "host", "endpoint", True, _ASSIGNMENT_OPERATORS, _HOST_PATTERN, group=1
    ),
)
_SCOPE_END_RULE = CredentialRule(
    "scope", "", False, ("\n",), r"\n[\t\r ]*(?=\n|\[[\w .-]+\][\t\r ]*\n)"
)


def find_secrets(documents: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add ``secrets``: the reported parts as ``kind``, ``start`` and exclusive ``end``.

    Positions count code points from 0. Parts are sorted by start, then in the order of `PARTS`.
    Those of one kind are leftmost and never overlap; those of different kinds may. Null and empty
    texts have none, and long ones are searched whole. All rows stay, repeated or without an id,
    with all columns but an earlier ``secrets``; an empty table stays empty. An ``assign`` part is
    the whole assignment, from its keyword to the end of its value.
    """
    parts = _find_reportable_matches(documents, reach).withColumn(
        "start", expr("start - name_length")
    )
    place = array_position(lit([part.kind for part in CREDENTIAL_RULES]), col("kind"))
    in_order = sort_array(collect_list(struct("start", place, "kind", "end")))
    listed = transform(in_order, lambda p: struct(p["kind"], p["start"], p["end"]))
    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    found = summarize(parts, ["key"], secrets=listed.cast(kind))
    joined = _join_findings(documents.drop("secrets"), found, "secrets")
    return joined.withColumn("secrets", coalesce("secrets", array().cast(kind)))


def redact_secrets(documents: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Put `REDACTION_MARK` in place of the reported parts' values, one mark for those that overlap.

    Nothing changes but those texts and their ``n_chars``.
    """
    in_order = Window.partitionBy("key").orderBy("start", "end")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = _find_reportable_matches(documents, reach).withColumn(
        "is_apart", col("start") > covered
    )
    parts = parts.withColumn("run", count_if("is_apart").over(in_order))
    runs = summarize(parts, ["key", "run"], start="min(start)", end="max(end)")
    found = summarize(
        runs, ["key"], spans="sort_array(collect_list(struct(start, end)))"
    )
    name = unique_column_name(documents, "_spans")
    return replace_spans(
        _join_findings(documents, found, name), col(name), REDACTION_MARK
    ).drop(name)


def _join_findings(documents: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Join a table of row keys and values to the documents, the values as column ``name``."""
    key = unique_column_name(documents, "_key")
    found = prevent_large_broadcast(materialize(found.toDF(key, name)))
    return documents.withColumn(key, row_key()).join(found, key, "left").drop(key)


def _find_reportable_matches(documents: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones that have a complement within ``reach``.

    The interval join runs on cells of about that width, so a part meets its neighbours only,
    however many parts a document has.
    """

    def in_cells(rows: DataFrame, margin: int) -> DataFrame:
        cells = f"sequence((start - {margin}) DIV {reach + 1}, (end + {margin}) DIV {reach + 1})"
        return rows.withColumn("cell", explode(expr(cells)))

    parts = materialize(_find_candidate_matches(documents))
    complements = in_cells(parts, reach).selectExpr(
        "key",
        "scope",
        "cell",
        "NOT is_secret AS is_secret",
        "start AS from",
        "end AS to",
    )
    weak = in_cells(parts.filter("is_weak"), 0).alias("weak")
    near = [
        expr(f"weak.{name} = other.{name}")
        for name in ("key", "scope", "cell", "is_secret")
    ]
    near.append(expr(f"other.from <= end + {reach} AND start <= other.to + {reach}"))
    # Both sides grow with the corpus, so neither is broadcast.
    linked = weak.join(complements.hint("merge").alias("other"), near, "semi")
    linked = linked.drop("cell").distinct()
    reported = parts.filter("NOT is_weak").unionByName(linked)
    return reported.select("key", "kind", "start", "end", "name_length")


def _find_candidate_matches(documents: DataFrame) -> DataFrame:
    """Every part, weak or not, with its document's ``key``, its ``scope`` and its value's span."""
    texts = documents.select(row_key().alias("key"), sanitized_text().alias("text"))
    matched = texts.withColumns(
        {part.kind: _extract_matches(part) for part in CREDENTIAL_RULES}
    )
    has_weak = reduce(
        or_, (array_size(part.kind) > 0 for part in CREDENTIAL_RULES if part.is_weak)
    )
    matched = matched.withColumn(
        _SCOPE_END_RULE.kind, when(has_weak, _extract_matches(_SCOPE_END_RULE))
    )
    steps = concat(
        *(_match_offset_deltas(part) for part in (*CREDENTIAL_RULES, _SCOPE_END_RULE))
    )
    found = matched.select("key", inline(steps)).distinct()

    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("nth"))
    placed = found.repartition("key").withColumn("end", end)
    placed = placed.withColumn("start", expr("end - length"))
    ends_scope = col("kind") == _SCOPE_END_RULE.kind
    scope = count_if(ends_scope).over(Window.partitionBy("key").orderBy("start"))
    long_enough = [
        (col("kind") == p.kind) & (col("length") >= p.min_length)
        for p in CREDENTIAL_RULES
    ]
    return (
        placed.withColumn("scope", scope)
        .filter(reduce(or_, long_enough))
        .select(
            *("key", "scope", "kind", "start", "end", "name_length"),
            col("kind")
            .isin([p.kind for p in CREDENTIAL_RULES if p.role == "secret"])
            .alias("is_secret"),
            col("kind")
            .isin([p.kind for p in CREDENTIAL_RULES if p.is_weak])
            .alias("is_weak"),
        )
    )


def _extract_matches(part: CredentialRule, group: int = 0) -> Column:
    has_sign = reduce(or_, (col("text").contains(sign) for sign in part.signs))
    matches = regexp_extract_all("text", lit(part.pattern), group)
    return when(has_sign, matches).otherwise(array())


def _match_offset_deltas(part: CredentialRule) -> Column:
    """For each match, the ``length`` of its value and how far it ends beyond the one before.

    No built-in gives the positions of all matches. They are the running totals of the lengths of
    the matches and of the gaps that splitting by the same pattern leaves.
    """
    gaps = split("text", part.pattern)
    spans = _extract_matches(part, part.group)
    zipped = arrays_zip(
        col(part.kind).alias("match"), gaps.alias("gap"), spans.alias("span")
    )

    def step(found: Column, nth: Column) -> Column:
        before_value = length(found["match"]) - length(found["span"])
        return struct(
            lit(part.kind).alias("kind"),
            nth.alias("nth"),
            (length(found["gap"]) + length(found["match"])).alias("advance"),
            length(found["span"]).alias("length"),
            (before_value if part.with_name else lit(0)).alias("name_length"),
        )

    count = array_size(part.kind)
    return when(count > 0, transform(F.slice(zipped, 1, count), step)).otherwise(
        array()
    )
