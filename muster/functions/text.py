"""Column expressions for text cleanup."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    trim,
)

WHITE_SPACE = r"\p{IsWhite_Space}"


def strip(text: Column | str, also: str = "") -> Column:
    """Strip Unicode whitespace and the characters in ``also`` from both ends."""
    char_class = f"[{WHITE_SPACE}{also}]"
    # The lookbehind ensures each interior run is tried only once, keeping matching linear.
    return regexp_replace(
        text, rf"\A{char_class}+|(?<!{char_class}){char_class}++\z", ""
    )


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def strip_region_suffix(name: Column | str) -> Column:
    """A name without the home region that visitors add to it, as in ``Gasket (Metro)``."""
    return substring_index(name, "(", 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return lower(trim(text))
