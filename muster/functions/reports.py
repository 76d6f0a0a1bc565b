"""Extract the title, labelled lines and member tags from free-text workout reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    substring_index,
)

from muster.functions.text import WHITE_SPACE, null_if_empty, strip

# Anchor each match to the end of the previous tag, so text with unclosed tags is scanned only once.
_NEXT_TAG_PATTERN = r"(?s)\G(?>.*?<@)([^>]*+)>"


def title(text: Column | str) -> Column:
    """Return the text before the first newline, or the whole text if there is none."""
    return substring_index(text, "\n", 1)


def extract_body(text: Column | str) -> Column:
    """Return the text after the title line, or an empty string if there is none."""
    return coalesce(substr(text, length(title(text)) + 2), lit(""))


def _extract_after_label(text: Column | str, label: str) -> Column:
    """Return the text between the first ``label`` and a newline, or null if missing or empty."""
    return null_if_empty(regexp_extract(text, rf"{label}(?:([^\n]*+)\n)?", 1))


def extract_people_line(text: Column | str, label: str) -> Column:
    """Extract the untrimmed list of people after a label such as ``PAX:`` or ``Q:``.

    Accepts ``PAX: x``, ``PAX :x`` and ``_PAX:_ x``. The colon or space may be omitted when a tag
    follows. The label can appear anywhere, even at the end of a word.
    """
    space = WHITE_SPACE
    separator_pattern = f"(?<=_{label}):|:{space}|{space}:|[:{space}](?=<)|(?=<@)"
    return _extract_after_label(text, f"(?i:{label}(?:{separator_pattern}))")


def field(text: Column | str, *labels: str) -> Column:
    """Extract the trimmed value after the first of ``labels`` that is followed by a colon."""
    # Matching the colon first is faster than case-folding every character.
    return null_if_empty(
        strip(_extract_after_label(text, f":(?<=(?iu:{'|'.join(labels)}):)"))
    )


def extract_tagged_ids(line: Column | str) -> Column:
    """Extract the distinct ids, verbatim, from the ``<@id>`` tags in ``line``."""
    return array_distinct(regexp_extract_all(line, lit(_NEXT_TAG_PATTERN), 1))


def extract_untagged_tokens(line: Column | str) -> Column:
    """Split ``line`` on commas and member tags."""
    return split(line, ",|<@[^>]*+>")
