"""Fuzzy name matching within an edit distance of 1, without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from muster.operators.grouping import summarize
from muster.operators.joins import skew_join


def match_within_one_edit(
    written_names: DataFrame, known_names: DataFrame, scope: str
) -> DataFrame:
    """Match distinct ``written_name`` and ``known_name`` per ``scope`` at edit ``distance`` 0 or 1.

    Matching names become equal after deleting at most one character from each, so the join is on
    the hashes of these deletion variants, followed by an exact Levenshtein check. Written names too
    long to match any known name are filtered out before variants are generated.
    """
    max_lengths = summarize(known_names, [scope], longest="max(length(known_name))")
    candidates = skew_join(written_names, max_lengths, [scope]).filter(
        "length(written_name) <= longest + 1"
    )
    pairs = skew_join(
        _deletion_variants(candidates, scope, "written_name"),
        # Avoid an oversized broadcast: Spark estimates the variants at the size of the input names.
        _deletion_variants(known_names, scope, "known_name").hint("merge"),
        [scope, "deletion"],
        "inner",
    )
    return (
        pairs.drop("deletion")
        .distinct()
        .withColumn("distance", levenshtein("written_name", "known_name", 1))
        .filter("distance >= 0")
    )


def _deletion_variants(names: DataFrame, scope: str, name_col: str) -> DataFrame:
    """Return one hash row per single-character deletion of a name, plus one for the full name."""
    positions = names.selectExpr(
        scope, name_col, f"explode(sequence(0, length({name_col}))) AS kept"
    )
    return positions.selectExpr(
        scope,
        name_col,
        f"xxhash64(left({name_col}, kept) || substr({name_col}, kept + 2)) AS deletion",
    )
