"""Iterative graph algorithms as DataFrame joins and aggregates.

Each iteration is a join of the edge table with the current labels or ranks
followed by an aggregate; edges are persisted once, and the evolving state
is checkpointed to the shared checkpoint folder every few iterations so the
plan (and the recovery lineage after a lost executor) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.operators.joins import DEFAULT_BROADCAST_ROWS
from clickwell.session import work_dir

CHECKPOINT_EVERY = 8


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_iterations: int = 200,
) -> DataFrame:
    """PageRank over an undirected weighted graph given as ``src, dst, weight`` rows.

    A node passes its rank to its neighbours in proportion to edge weight:
    r(v) = (1 - d) / n + d * sum_u r(u) * w(u, v) / W(u). Nodes are those
    with at least one edge, so no rank leaks and ranks sum to 1. Iterates
    until no rank changes by more than ``tolerance`` of itself between
    checks. Returns ``node, rank``.
    """
    spark = edges.sparkSession
    work_dir(spark)
    edges = edges.select("src", "dst", "weight").checkpoint()
    both = edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    directed = (
        both.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"))
        .persist()
    )
    # Start from the weighted degree share: on an undirected graph that is the
    # undamped fixed point, so few iterations remain to reach the damped one.
    totals = out_weight.agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("w")).first()
    n = totals["n"]
    if n == 0:
        directed.unpersist()
        return out_weight.select(F.col("src").alias("node"), F.lit(None).cast("double").alias("rank"))
    small = n <= DEFAULT_BROADCAST_ROWS
    ranks = out_weight.select(
        F.col("src").alias("node"), (F.col("_w") / F.lit(float(totals["w"]))).alias("rank")
    ).checkpoint()
    base = (1.0 - damping) / n
    for iteration in range(1, max_iterations + 1):
        side = F.broadcast(ranks) if small else ranks
        incoming = (
            directed.join(side, directed["src"] == side["node"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        )
        new_ranks = incoming.select(
            F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank")
        )
        if iteration % CHECKPOINT_EVERY == 0:
            new_ranks = new_ranks.checkpoint()
            old = F.broadcast(ranks) if small else ranks
            delta = (
                new_ranks.join(old.withColumnRenamed("rank", "_old"), "node")
                .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("d"))
                .first()["d"]
            )
            ranks = new_ranks
            if delta is not None and delta < tolerance:
                break
        else:
            ranks = new_ranks
    result = ranks.checkpoint()
    directed.unpersist()
    return result


def merge_neighbours(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Merge every node into the smallest of itself and its neighbours.

    Returns ``node, into`` for all nodes with an edge to another node, and the
    distinct links ``node, other`` that are left between merged nodes, in both
    directions. Nodes are connected if and only if those they merged into are,
    and the smallest node of a component stays. Nodes that share many
    neighbours keep few of their links.
    """
    pairs = (
        edges.where(F.col(left) != F.col(right))
        .select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
        .distinct()
        .checkpoint()
    )
    merged = (
        pairs.select("low", F.explode(F.array("low", "high")).alias("node"))
        .groupBy("node")
        .agg(F.min("low").alias("into"))
        .checkpoint()
    )
    ends = (
        pairs.join(merged.select(F.col("node").alias("low"), F.col("into").alias("node")), "low")
        .join(merged.select(F.col("node").alias("high"), F.col("into").alias("other")), "high")
        .select("node", "other")
        .where("node <> other")
    )
    both = F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))
    return merged, ends.select(F.inline(both)).distinct().checkpoint()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph, labelled by their smallest node.

    Neighbours are merged once, so that dense groups do not carry all their
    links through every round. Then every node points to a smaller node of its
    component. In each round a node takes the smallest label two steps up that
    it or a neighbour has, and passes a neighbour's smaller label on to the node
    it pointed to, so whole trees merge at once and long chains need few rounds.
    Rounds go on until no label changes. Labels are combined in every task
    before they are shuffled, so a node with very many neighbours costs no more
    than its edges. Edges with a null end are left out. Returns ``node,
    component`` for nodes with an edge to another node.
    """
    work_dir(edges.sparkSession)
    merged, links = merge_neighbours(edges, left, right)
    labels = links.groupBy("node").agg(F.min(F.least("node", "other")).alias("label")).checkpoint()
    while True:
        raised = labels.join(
            labels.select(F.col("node").alias("label"), F.col("label").alias("above")), "label"
        )
        offers = (
            links.join(raised, "node")
            .groupBy(F.col("other").alias("node"))
            .agg(F.min("above").alias("offer"))
        )
        own = F.struct(
            "node", F.least("above", "offer").alias("label"), F.col("label").alias("before")
        )
        passed_on = F.struct(
            F.col("label").alias("node"),
            F.col("offer").alias("label"),
            F.lit(None).cast(labels.schema["label"].dataType).alias("before"),
        )
        updated = (
            raised.join(offers, "node")
            .select(F.inline(F.array(own, passed_on)))
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("before").alias("before"))
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.where("label <> before").isEmpty():
            break
    found = labels.select(F.col("node").alias("into"), F.col("label").alias("component"))
    named = merged.join(found, "into", "left")
    return named.select("node", F.coalesce("component", "into").alias("component")).checkpoint()


def min_label_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph, labelled by their smallest ``left`` node.

    ``edges`` links ``left`` nodes (labelled) to ``right`` nodes (connectors).
    Each connector links its nodes to the smallest of them, which keeps the
    components and needs one link per edge. Returns ``left, component``.
    """
    links = edges.select(left, right).distinct()
    smallest = links.groupBy(right).agg(F.min(left).alias("_smallest"))
    found = connected_components(links.join(smallest, right), left, "_smallest")
    return (
        links.select(left)
        .distinct()
        .join(found.withColumnRenamed("node", left), left, "left")
        .select(left, F.coalesce("component", left).alias("component"))
    )
