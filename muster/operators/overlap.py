"""An exact set-similarity join that avoids generating candidate pairs from frequent elements.

Elements are globally ordered by ascending frequency. If two sets share n elements, each has at
least n remaining at their first common one, so only that prefix of each set is indexed (the prefix
and positional filters of Xiao et al., 2008). An element found in a third of all sets thus generates
no candidates. When prefixes match, per-set bitmaps give an upper bound on the overlap (Sandes et
al., 2020), and only pairs that can still reach their threshold are emitted and fully verified.

These filters require several shuffles. A scope with few owners has few enough pairs for one task
to count them all after a single shuffle.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, monotonically_increasing_id

from muster.operators.grouping import summarize
from muster.operators.joins import skew_join
from muster.operators.partitioning import (
    NARROW_TASK_FILE_BYTES,
    repartition_by_size,
    prevent_large_broadcast,
)
from muster.sources.scratch import materialize

# Approximate number of owners of one element, or elements of one set, processed together. Larger
# groups are split into tiles, which can run in different tasks.
_TILE = 512
# Maximum membership rows in a small scope. Its owners must also fit in one tile.
_SMALL_SCOPE_ROWS = 100_000
# Number of hash buckets used to break ties between elements of equal frequency.
_RANKS = 64
# Columns holding the 64-bit words of a set's bitmap.
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(8)]


def find_overlapping_sets(
    memberships: DataFrame,
    scope: str,
    owner: str,
    element: Sequence[str],
    min_share: Fraction,
    min_common: int = 1,
) -> DataFrame:
    """Return all pairs of owners within a ``scope`` whose sets meet the overlap thresholds.

    ``memberships`` must be deduplicated and is read four times. A pair must share at least
    ``min_common`` elements and ``min_share`` of each set. Returns ``scope``, the owners ``a`` and
    ``b`` (``a`` < ``b``), ``common`` (intersection size) and ``either`` (union size).
    """
    numerator = min_share.numerator
    denominator = min_share.denominator
    min_overlap = expr(
        f"greatest({min_common}, (size * {numerator} + {denominator - 1}) DIV {denominator}) AS need"
    )
    sets = summarize(memberships, [scope, owner], size="count(*)")
    sets = materialize(
        sets.select("*", monotonically_increasing_id().alias("id"), min_overlap)
    )
    is_large = f"count(*) > {_TILE} OR sum(size) > {_SMALL_SCOPE_ROWS}"
    large_scopes = (
        summarize(sets, [scope], is_large=is_large).filter("is_large").select(scope)
    )
    large_scopes = prevent_large_broadcast(materialize(large_scopes))

    small_scope_rows, large_scope_rows = (
        skew_join(memberships, large_scopes, [scope], how) for how in ("anti", "semi")
    )
    large_scope_sets = skew_join(
        sets.filter("size >= need"), large_scopes, [scope], "semi"
    )
    return _find_pairs_by_counting(
        small_scope_rows, scope, owner, element, min_overlap
    ).union(
        _find_pairs_by_filtering(
            large_scope_rows, large_scope_sets, scope, owner, element
        )
    )


def _find_pairs_by_counting(
    memberships: DataFrame,
    scope: str,
    owner: str,
    element: Sequence[str],
    min_overlap: Column,
) -> DataFrame:
    """Find pairs in small scopes by counting each scope's co-occurrences within one task."""
    # Use smaller partitions: a task holds a count per co-occurring pair, several per membership.
    partitioned = repartition_by_size(
        memberships.dropna(subset=[scope, owner]), [scope], NARROW_TASK_FILE_BYTES // 4
    )
    with_sizes = partitioned.withColumn(
        "size", count("*").over(Window.partitionBy(scope, owner))
    )
    inverted_index = summarize(
        with_sizes.select("*", min_overlap)
        .filter("size >= need")
        .dropna(subset=list(element)),
        [scope, *element],
        crowd=f"sort_array(collect_list(struct({owner} AS name, size, need)))",
    )
    cooccurrences = inverted_index.selectExpr(
        scope, "crowd", "posexplode(crowd) AS (nth, second)"
    ).selectExpr(scope, "second", "explode(slice(crowd, 1, nth)) AS first")
    pairs = cooccurrences.selectExpr(
        scope,
        "first.name AS a",
        "second.name AS b",
        "first.size + second.size AS sizes",
        "greatest(first.need, second.need) AS need",
    )
    return (
        summarize(pairs, pairs.columns, common="count(*)")
        .filter("common >= need")
        .selectExpr(scope, "a", "b", "common", "sizes - common AS either")
    )


def _find_pairs_by_filtering(
    memberships: DataFrame,
    sets: DataFrame,
    scope: str,
    owner: str,
    element: Sequence[str],
) -> DataFrame:
    """Find pairs in scopes of any size, verifying only the candidates that pass the filters."""
    shared_items = summarize(memberships, [scope, *element], owners="count(*)").filter(
        "owners > 1"
    )
    shared_items = materialize(
        shared_items.withColumn("item", monotonically_increasing_id())
    )
    postings = skew_join(
        memberships, prevent_large_broadcast(shared_items), [scope, *element], "inner"
    )
    postings = skew_join(postings, sets, [scope, owner], "inner")
    postings = materialize(postings.select("id", "need", "item", "owners"))
    outlines = materialize(_outline(postings))

    pairs = _verify_candidates(
        _meetings(postings, outlines).distinct(), postings, outlines
    )
    pairs = skew_join(
        pairs, sets.selectExpr("id", scope, f"{owner} AS one", "size"), ["id"]
    )
    other_sets = sets.selectExpr(
        "id AS other_id", f"{owner} AS other", "size AS other_size"
    )
    return skew_join(pairs, other_sets, ["other_id"]).selectExpr(
        scope,
        "least(one, other) AS a",
        "greatest(one, other) AS b",
        "common",
        "size + other_size - common AS either",
    )


def _outline(postings: DataFrame) -> DataFrame:
    """Return each set's count of shared ``items``, their bitmap and their number of ``tiles``.

    Each item sets one bit, so two bitmaps differ in no more bits than their sets do in items.
    """
    bits = postings.selectExpr(
        "id", f"int(pmod(xxhash64(item), {64 * len(_BITMAP_COLUMNS)})) AS bit"
    )
    bitmap_aggs = {
        name: f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word, name in enumerate(_BITMAP_COLUMNS)
    }
    num_tiles = f"shiftleft(1L, greatest(0, int(log2(count(*) / {_TILE}))))"
    return summarize(bits, ["id"], items="count(*)", tiles=num_tiles, **bitmap_aggs)


def _meetings(postings: DataFrame, outlines: DataFrame) -> DataFrame:
    """Generate candidate pairs that may overlap by ``need``, once per qualifying prefix element.

    The remaining element count (``left``) comes from a rank histogram to avoid sorting large sets.
    """
    ranked = postings.selectExpr(
        "*", f"owners * {_RANKS} + pmod(hash(item), {_RANKS}) AS rank"
    )
    remaining = F.sum("count").over(Window.partitionBy("id").orderBy(desc("rank")))
    prefixes = (
        ranked.groupBy("id", "need", "rank").count().withColumn("left", remaining)
    )
    prefixes = skew_join(prefixes.filter("left >= need").drop("need"), outlines, ["id"])
    prefix_postings = skew_join(ranked, prefixes, ["id", "rank"], "inner")
    prefix_postings = prefix_postings.selectExpr(
        "*", f"ceil(owners / {_TILE}) AS lanes"
    )

    replicated = prefix_postings.selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    salted = prefix_postings.selectExpr(
        "item",
        "pmod(xxhash64(id), lanes) AS lane",
        *(
            f"{name} AS other_{name}"
            for name in ("id", "need", "left", "items", "tiles", *_BITMAP_COLUMNS)
        ),
    )
    min_overlap = "greatest(need, other_need)"
    hamming_distance = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in _BITMAP_COLUMNS
    )
    # Both sides grow with the data, so neither is broadcast.
    return (
        replicated.join(salted.hint("merge"), ["item", "lane"])
        .filter(f"id < other_id AND least(left, other_left) >= {min_overlap}")
        .filter(f"items + other_items - ({hamming_distance}) >= 2 * {min_overlap}")
        .selectExpr("id", "other_id", "tiles", "other_tiles", f"{min_overlap} AS need")
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Return the candidates whose intersection size (``common``) is at least ``need``.

    Each set is shuffled as one array per tile. Tile counts are powers of two, so each array of the
    set with more tiles joins to exactly one array of the other set.
    """
    arrays = summarize(
        skew_join(postings, outlines, ["id"]),
        ["id", expr("pmod(xxhash64(item), tiles) AS tile")],
        items="collect_list(item)",
    )
    other_arrays = arrays.toDF(*(f"other_{column}" for column in arrays.columns))
    tile_pairs = candidates.selectExpr(
        "*", "explode(sequence(0L, greatest(tiles, other_tiles) - 1)) AS part"
    ).selectExpr("*", "part % tiles AS tile", "part % other_tiles AS other_tile")
    overlaps = summarize(
        skew_join(
            skew_join(tile_pairs, arrays, ["id", "tile"]),
            other_arrays,
            ["other_id", "other_tile"],
        ),
        ["id", "other_id", "need"],
        common="sum(array_size(array_intersect(items, other_items)))",
    )
    return overlaps.filter("common >= need").drop("need")
