"""Text spans, given as zero-based code point offsets: ``start`` and exclusive ``end``."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    decode,
    encode,
    length,
    lit,
    substr,
    when,
    zip_with,
)

from muster.llm.corpus import unique_column_name, sanitized_text, with_edited_text


def replace_spans(documents: DataFrame, spans: Column, replacement: str) -> DataFrame:
    """Replace each span with ``replacement``. ``spans`` must be sorted and disjoint, or null.

    The text is sliced as UTF-32 bytes. Slicing a string would rescan it from the start for every
    span, which takes quadratic time on long texts with many spans.
    """
    temp_col = unique_column_name(documents, "_wide")
    utf32 = col(temp_col)

    def slice_text(start: Column, end: Column) -> Column:
        segment = substr(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        # Decoding strips one leading byte order mark, so prepend one to preserve any in the text.
        return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

    gap_starts = concat(array(lit(0)), spans["end"])
    gap_ends = concat(spans["start"], array((length(utf32) / 4).cast("bigint")))
    edited = when(
        utf32.isNotNull(),
        array_join(zip_with(gap_starts, gap_ends, slice_text), replacement),
    )
    encoded = when(array_size(spans) > 0, encode(sanitized_text(), "UTF-32"))
    return with_edited_text(documents.withColumn(temp_col, encoded), edited).drop(
        temp_col
    )
