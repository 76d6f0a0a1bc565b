"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected: a node with millions of neighbours is reduced by partial
aggregation and joined with `skew_join`. Intermediate results are materialized in the shared folder,
so losing an executor only recomputes the iterations since the last materialization.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from muster.operators.grouping import summarize
from muster.operators.iteration import iterate
from muster.operators.joins import skew_join
from muster.sources.scratch import materialize, temporary_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of an undirected edge list (``a``, ``b``) with its component's minimum node.

    Returns ``node`` and ``component``, omitting the minimum nodes, which are their own labels.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations.
    """
    with temporary_folder(input_edges.sparkSession) as temp_dir:
        edges = input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges = materialize(edges.distinct(), temp_dir)
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)).distinct(), temp_dir)
        return materialize(edges.selectExpr("high AS node", "low AS component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = summarize(edges, [col("high").alias("low")], least="min(low)")
    return skew_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = summarize(edges, ["high"], least="min(low)")
    return skew_join(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_checks = summarize(
        endpoints, ["node"], tangled="bool_or(is_high) AND count(*) > 1"
    )
    return node_checks.filter("tangled").isEmpty()


def compute_tree_metrics(nodes: DataFrame, scope: str) -> DataFrame:
    """Add ``root``, ``depth`` and ``descendants`` to a forest of ``node`` and ``parent``.

    Nodes are unique within ``scope``; a root's parent is null, and there must be no cycles. Pointer
    doubling doubles the distance covered above and below every node in each iteration, so a depth
    of d takes log d iterations and no ancestor list is built.
    """
    with temporary_folder(nodes.sparkSession) as temp_dir:
        initial_state = nodes.selectExpr(
            "*",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS depth",
            "1L AS size",
        )
        state, distance = materialize(initial_state, temp_dir), 1
        while not (active := state.filter(col("depth") == distance)).isEmpty():
            ancestors = state.selectExpr(
                scope, "node AS root", "root AS next_root", "depth AS further"
            )
            size_deltas = summarize(
                active, [scope, col("root").alias("node")], gained="sum(size)"
            )
            joined = skew_join(
                skew_join(state, ancestors, [scope, "root"]),
                size_deltas,
                [scope, "node"],
            )
            next_state = joined.selectExpr(
                *nodes.columns,
                "next_root AS root",
                "depth + further AS depth",
                "size + coalesce(gained, 0) AS size",
            )
            state, distance = materialize(next_state, temp_dir), 2 * distance
        metrics = state.selectExpr(
            *nodes.columns, "root", "depth", "size - 1 AS descendants"
        )
        return materialize(metrics)


def page_rank(
    edges: DataFrame, scope: str, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank per ``scope`` from ``source``, ``target`` and ``weight``.

    Returns ``scope``, ``node`` and ``score``; each graph's scores sum to 1. Dangling nodes (those
    without outgoing edges) distribute their score uniformly. One virtual node per graph, ``pool``,
    holds their total and also distributes the teleport probability, so each iteration is a single
    join and sum over numeric ids. ``edges`` is read twice.
    """
    endpoints = edges.selectExpr(
        scope, "stack(2, source, weight, target, 0L) AS (node, weight)"
    )
    nodes = summarize(endpoints, [scope, "node"], outgoing="sum(weight)")
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    transitions = materialize(_build_transitions(edges, nodes, scope))
    next_score = expr(
        f"sum(share * ({damping}D * score + if(id < 0, 1 - {damping}D, 0)))"
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = skew_join(transitions, scores, ["id"])
        return summarize(contributions, [col("to_id").alias("id")], score=next_score)

    initial_scores = transitions.filter("id < 0").selectExpr(
        "to_id AS id", "share AS score"
    )
    return skew_join(
        nodes, iterate(initial_scores, update_scores, iterations), ["id"]
    ).select(scope, "node", "score")


def _build_transitions(edges: DataFrame, nodes: DataFrame, scope: str) -> DataFrame:
    """Return transition weights (``share``) from ``id`` to ``to_id``. Virtual ids are negative."""
    graphs = summarize(nodes, [scope], size="count(*)", pool="-1 - min(id)")
    targets = skew_join(nodes, graphs, [scope]).selectExpr(
        scope,
        "node AS target",
        "id AS to_id",
        "outgoing = 0 AS dead_end",
        "size",
        "pool",
    )
    sources = nodes.withColumnRenamed("node", "source")
    indexed_edges = skew_join(
        skew_join(edges, sources, [scope, "source"]), targets, [scope, "target"]
    )
    transitions = indexed_edges.selectExpr(
        "id", "to_id", "weight / outgoing AS share", "dead_end", "pool"
    ).union(
        targets.selectExpr(
            "pool AS id", "to_id", "1 / size AS share", "dead_end", "pool"
        )
    )
    # Score sent to a dangling node also goes to the virtual node, which always has a self-loop.
    all_transitions = transitions.selectExpr(
        "id", "stack(2, to_id, share, pool, if(dead_end, share, 0D)) AS (to_id, share)"
    )
    return summarize(
        all_transitions.filter("share > 0 OR id < 0"),
        ["id", "to_id"],
        share="sum(share)",
    )
