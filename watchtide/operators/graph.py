"""Iterative graph algorithms. Each iteration is a join and an aggregation, materialized to shared scratch storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import sums
from watchtide.operators.skew import as_lookup
from watchtide.session import cached
from watchtide.sources.scratch import materialize, materialize_with_metrics

# To limit skew, each node's outgoing edges are salted into parts of roughly this size.
EDGES_PER_PART = 10_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges with ``source``, ``target`` and ``weight`` columns.

    Returns each ``node`` with its ``score``, ``in_weight`` and ``out_weight``. Dangling nodes distribute their score
    uniformly, so a score is the sum of incoming contributions plus a constant chosen to make all scores sum to 1.
    """
    edges = materialize(edges)
    nodes, graph_metrics = materialize_with_metrics(
        _compute_node_stats(nodes, edges), size=F.count("*")
    )
    transitions = (
        edges.join(nodes.selectExpr("node AS source", "out_weight", "parts"), "source")
        .join(nodes.selectExpr("node AS target", "parts AS target_parts"), "target")
        .selectExpr(
            "source AS node",
            "pmod(xxhash64(target), parts) AS part",
            "target",
            "target_parts",
            f"{damping}D * weight / out_weight AS share",
        )
    )
    received, total_received = (
        nodes.selectExpr("node", "parts", "0D AS received").limit(0),
        0.0,
    )

    def compute_score() -> Column:
        return F.coalesce("received", F.lit(0.0)) + (1 - total_received) / max(
            1, graph_metrics["size"]
        )

    # Cache the edges partitioned by join key, so each iteration shuffles only scores: one per node and part.
    with cached(transitions.repartition("node", "part")) as outgoing:
        for _ in range(iterations):
            replicated = received.selectExpr(
                "node", "explode(sequence(0, parts - 1)) AS part", "received"
            )
            by_target = outgoing.join(replicated, ["node", "part"], "left").groupBy(
                "target", "target_parts"
            )
            contributions = by_target.agg(F.sum(F.col("share") * compute_score())).toDF(
                *received.columns
            )
            received, iteration_metrics = materialize_with_metrics(
                contributions, total=F.sum("received")
            )
            total_received = iteration_metrics["total"] or 0.0
    return nodes.join(received, "node", "left").select(
        "node", compute_score().alias("score"), "in_weight", "out_weight"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable over undirected edges ``a`` < ``b``.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al., 2014). This
    converges in a logarithmic number of iterations even for long paths, and never increases the edge count.
    """
    edges = materialize(edges.select("a", "b"))
    changed = True
    while changed:
        updated_edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=F.count_if("moved")
        )
        edges = updated_edges.drop("moved")
        changed = metrics["moved"] > 0
    roots = edges.selectExpr("b AS node", "a AS root")
    return nodes.join(roots, "node", "left").select(
        *nodes.columns, F.coalesce("root", "node").alias("component")
    )


def _compute_node_stats(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct node with its total edge weights and the number of ``parts`` for its outgoing edges."""
    return (
        nodes.selectExpr("node", "0L AS in_weight", "0L AS out_weight")
        .union(edges.selectExpr("stack(2, source, 0L, weight, target, weight, 0L)"))
        .groupBy("node")
        .agg(
            *sums("in_weight", "out_weight"),
            F.expr(f"1 + count_if(out_weight > 0) DIV {EDGES_PER_PART} AS parts"),
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbors = as_lookup(edges.groupBy("b").agg(F.min("a")).toDF("a", "least"))
    return edges.join(min_neighbors, "a", "left").selectExpr(
        "coalesce(least, a) AS a", "b", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbors = as_lookup(edges.groupBy("b").agg(F.min("a").alias("least")))
    return (
        edges.join(min_neighbors, "b")
        .selectExpr(
            "least AS a", "if(a = least, b, a) AS b", "moved OR a != least AS moved"
        )
        .groupBy("a", "b")
        .agg(F.bool_or("moved").alias("moved"))
    )
