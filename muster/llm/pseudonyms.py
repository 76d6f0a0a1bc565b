"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes its format's validation is replaced by another valid value of that format,
chosen by a keyed Feistel permutation. Equal values map to the same pseudonym in all documents,
regardless of punctuation, and distinct values never collide. This preserves referential integrity
without a lookup table or a shuffle, and the mapping can only be reversed with the key.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from muster.llm.batches import map_texts
from muster.llm.corpus import unique_column_name, with_edited_text
from muster.llm.feistel import FeistelCipher

_MONTH_NAMES = "January February March April May June July August September October November December".split()
_FIRST_DATE = date(1900, 1, 1)
_LAST_DATE = date(2099, 12, 31)
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELDS = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
# Valid IPv4 octet values, keyed by number of digits.
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _replace_matches(pattern: str, written: str, replacements: Iterable) -> str:
    """Replace each match of ``pattern`` in ``written`` with the next item of ``replacements``."""
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: str(next(remaining)), written)


def _pseudonymize_card(written: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""

    def append_luhn_digit(payload: list[str]) -> list[str]:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return [
            *payload,
            str(-sum(sum(divmod(product, 10)) for product in weighted) % 10),
        ]

    network, *account, check_digit = re.findall("[0-9]", written)
    if append_luhn_digit([network, *account])[-1] != check_digit:
        raise ValueError("wrong check digit")
    account = cipher.choices(account, [digits] * len(account), f"card {network}")
    return _replace_matches("[0-9]", written, append_luhn_digit([network, *account]))


def _pseudonymize_iban(written: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an IBAN, preserving the country code and the letter/digit pattern."""
    normalized = written.replace(" ", "")
    country, account = normalized[:2], normalized[4:]

    def with_check_digits(account: str) -> str:
        number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
        return f"{country}{98 - number % 97:02d}{account}"

    if with_check_digits(account) != normalized:
        raise ValueError("wrong check digits")
    alphabets = [digits if char in digits else ascii_uppercase for char in account]
    account = "".join(cipher.choices(account, alphabets, f"iban {country}"))
    return _replace_matches("[^ ]", written, with_check_digits(account))


def _pseudonymize_ssn(written: str, cipher: FeistelCipher) -> str:
    fields = cipher.choices(
        [int(field) for field in written.split("-")], _SSN_FIELDS, "ssn"
    )
    return "{:03d}-{:02d}-{:04d}".format(*fields)


def _pseudonymize_phone(written: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a phone number, preserving up to two leading digits of the country code."""
    number = re.findall("[0-9]", written)
    if written.startswith("+"):
        prefix_len = 1 if number[0] in "17" else 2
    else:
        prefix_len = len(number) - 10
    number[prefix_len:] = cipher.choices(
        number[prefix_len:], [digits] * (len(number) - prefix_len), "phone"
    )
    return _replace_matches("[0-9]", written, number)


def _pseudonymize_ip_address(written: str, cipher: FeistelCipher) -> str:
    octets = written.split(".")
    ranges = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.choices([int(octet) for octet in octets], ranges, "ip"))
    )


def _pseudonymize_email(written: str, cipher: FeistelCipher) -> str:
    """Pseudonymize the local part's ASCII letters and digits, preserving case and the domain."""
    local_part, domain = written.split("@")
    chars = re.findall("[0-9A-Za-z]", local_part)
    if not chars:
        raise ValueError("nothing to exchange")
    alphabets = [digits if char in digits else ascii_lowercase for char in chars]
    permuted = cipher.choices(
        [c.lower() for c in chars], alphabets, f"email {domain.lower()}"
    )
    cased = (new.upper() if old.isupper() else new for old, new in zip(chars, permuted))
    return f"{_replace_matches('[0-9A-Za-z]', local_part, cased)}@{domain}"


def _permute_date(original: date, cipher: FeistelCipher) -> date:
    """Permute a date. Days after the 12th map to each other, as they disambiguate day and month."""
    permuted = original
    num_days = (_LAST_DATE - _FIRST_DATE).days + 1
    while True:
        permuted = _FIRST_DATE + timedelta(
            cipher.number((permuted - _FIRST_DATE).days, num_days, "date")
        )
        if (permuted.day > len(_MONTH_NAMES)) == (original.day > len(_MONTH_NAMES)):
            return permuted


def _make_date_pseudonymizer(
    field_order: str, template: str
) -> Callable[[str, FeistelCipher], str]:
    """Build a pseudonymizer that parses dates in ``field_order`` and formats with ``template``."""

    def pseudonymize_date(written: str, cipher: FeistelCipher) -> str:
        tokens = re.findall(r"\w+", written)
        numbers = [
            _MONTH_NAMES.index(token) + 1 if token in _MONTH_NAMES else int(token)
            for token in tokens
        ]
        value = date(*(numbers[field_order.index(field)] for field in "ymd"))
        if not _FIRST_DATE <= value <= _LAST_DATE:
            raise ValueError("no date of a living person")
        value = _permute_date(value, cipher)
        return template.format(
            y=value.year, m=value.month, d=value.day, name=_MONTH_NAMES[value.month - 1]
        )

    return pseudonymize_date


def _pseudonymize_slash_date(written: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a date as MM/DD/YYYY, or as DD/MM/YYYY if the first field exceeds 12."""
    if int(written.split("/")[0]) > len(_MONTH_NAMES):
        return _make_date_pseudonymizer("dmy", "{d:02d}/{m:02d}/{y}")(written, cipher)
    return _make_date_pseudonymizer("mdy", "{m:02d}/{d:02d}/{y}")(written, cipher)


class PiiFormat(NamedTuple):
    """A PII format. ``replace`` returns a match's pseudonym, or raises ValueError if invalid."""

    kind: str
    pattern: str
    replace: Callable[[str, FeistelCipher], str]


_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NAMES)})"
# A Unicode local part must start at a word boundary; an ASCII one may directly follow non-ASCII
# letters.
_EMAIL_LOCAL_PART_PATTERN = r"(?:(?u:(?<!\w)[\w.%+-]{1,64})|[\w.%+-]{1,64})"
PII_FORMATS = (
    PiiFormat(
        "email",
        _EMAIL_LOCAL_PART_PATTERN + r"@(?u:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", r"[A-Z]{2}\d\d[A-Z\d]{11,30}", _pseudonymize_iban),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        r"\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d",
        _make_date_pseudonymizer("ymd", "{y}-{m:02d}-{d:02d}"),
    ),
    PiiFormat("date", r"\d\d?/\d\d?/\d{4}", _pseudonymize_slash_date),
    PiiFormat(
        "date",
        r"\d\d?\.\d\d?\.\d{4}",
        _make_date_pseudonymizer("dmy", "{d:02d}.{m:02d}.{y}"),
    ),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
        _make_date_pseudonymizer("mdy", "{name} {d}, {y}"),
    ),
    PiiFormat(
        "date",
        rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
        _make_date_pseudonymizer("dmy", "{d} {name} {y}"),
    ),
)
# A match must not be part of a word or a longer dotted number, but a time may follow a date.
_PII_PATTERN = re.compile(
    r"(?<!\w)(?<!\d\.)(?:{})(?:(?!\w|\.\d)|(?=T\d\d:))".format(
        "|".join(f"({pii_format.pattern})" for pii_format in PII_FORMATS)
    ),
    re.ASCII,
)
# Every PII value contains one of these, so texts without them can be skipped in native code.
_PREFILTER_PATTERN = r"\d{3}|\d\.\d|\+\d|@"
_RESULT_SCHEMA = (
    "text string, pseudonyms array<struct<kind: string, start: bigint, end: bigint>>"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "pseudonyms": pa.list_(_SPAN_TYPE)})


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add a ``pseudonyms`` column of replaced spans.

    Each span has a ``kind``, ``start`` and exclusive ``end``, in code points of the new text.
    Texts without valid values, including null and empty ones, are unchanged and get an empty list.
    Long texts are scanned in full. If valid values overlap, the leftmost takes precedence, then the
    first in `PII_FORMATS`. All rows are preserved, including duplicates and null ids, as are all
    columns except an existing ``pseudonyms``. Empty input produces empty output.
    """
    cipher = _get_cipher(key, shift=1)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for i in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).tolist():
            text, spans = pseudonymize_text(texts[i].as_py(), cipher)
            results[i] = (text if spans else None, spans)
        return pa.array(results, _RESULT_TYPE)

    temp_col = unique_column_name(documents, "_exchanged")
    mapped = documents.withColumn(
        temp_col, map_texts(documents.sparkSession, pseudonymize_batch, _RESULT_SCHEMA)
    )
    edited = with_edited_text(mapped, col(temp_col)["text"])
    return edited.withColumn("pseudonyms", col(temp_col)["pseudonyms"]).drop(temp_col)


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize`. Dates are restored with their format's standard zero padding.

    Uses the spans in ``pseudonyms``, treating null as empty. Rescanning the text would be
    unreliable, because part of a pseudonym may happen to form a valid value with adjacent digits.
    """
    cipher = _get_cipher(key, shift=-1)

    def restore_text(text: str, spans: list[dict]) -> str:
        matches = (
            _PII_PATTERN.fullmatch(text[span["start"] : span["end"]]) for span in spans
        )
        replacements = (
            _build_replacement(match, cipher, span["start"])
            for match, span in zip(matches, spans)
        )
        return _apply_replacements(text, replacements)[0]

    def restore_batch(texts: pa.Array, pseudonyms: pa.Array) -> pa.Array:
        rows = zip(texts, pseudonyms.to_pylist())
        restored = [
            restore_text(text.as_py(), spans) if spans else None for text, spans in rows
        ]
        return pa.array(restored, pa.string())

    restored = map_texts(
        documents.sparkSession, restore_batch, "string", col("pseudonyms")
    )
    return with_edited_text(documents, restored).drop("pseudonyms")


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the ``(kind, start, end)`` span of each pseudonym."""
    return _apply_replacements(text, _find_replacements(text, cipher))


class _Replacement(NamedTuple):
    kind: str
    start: int
    end: int
    other: str


def _get_cipher(key: bytes, shift: int) -> FeistelCipher:
    if len(key) < 16:
        raise ValueError("The key must have at least 16 bytes.")
    return FeistelCipher(key, shift)


def _build_replacement(
    match: re.Match, cipher: FeistelCipher, start: int
) -> _Replacement:
    pii_format = PII_FORMATS[match.lastindex - 1]
    return _Replacement(
        pii_format.kind,
        start,
        start + len(match[0]),
        pii_format.replace(match[0], cipher),
    )


def _find_replacements(text: str, cipher: FeistelCipher) -> Iterator[_Replacement]:
    """Yield a replacement for each valid PII value, from left to right.

    A match may fail validation only because it includes an adjacent number. Invalid matches are
    therefore retried without their trailing groups, and then the search resumes inside the match.
    """
    search_pos = 0
    while match := _PII_PATTERN.search(text, search_pos):
        start = match.start()
        search_pos = match.start() + 1
        while match:
            try:
                replacement = _build_replacement(match, cipher, start)
            except ValueError:
                last_space = text.rfind(" ", *match.span())
                match = (
                    _PII_PATTERN.match(text, start, last_space)
                    if last_space > start
                    else None
                )
            else:
                yield replacement
                match, search_pos = None, replacement.end


def _apply_replacements(
    text: str, replacements: Iterable[_Replacement]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, prev_end, offset = [], [], 0, 0
    for kind, start, end, new_value in replacements:
        parts += [text[prev_end:start], new_value]
        spans.append((kind, start + offset, start + offset + len(new_value)))
        prev_end = end
        offset = offset + len(new_value) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans
