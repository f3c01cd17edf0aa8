"""Iterative graph jobs as DataFrame joins: connected components and root finding.

Each round is a few joins and aggregates over the whole graph; Spark's driver only
reads one count per round to test convergence. State is cut from its lineage
with a reliable checkpoint every round, so plans stay short and a lost executor
recomputes one round at most. The session must have a checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (smallest node of its component), size; see ``component_labels``."""
    labels = component_labels(nodes, edges)
    # Stored sizes let Spark split the join where one component holds most nodes.
    sizes = labels.groupBy("component").agg(F.count("*").alias("size")).checkpoint()
    return labels.join(sizes, "component").select("node", "component", "size")


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (smallest node of its component).

    nodes: one column ``node``; edges: ``a``, ``b`` (undirected; ends missing from nodes
    are added). Labels start as the node itself. Each round every node takes the smallest
    label among its neighbours, and hands it to the node its old label names, so whole
    trees of labels hook onto smaller ones; then each label is replaced by its own label.
    The number of rounds grows with the logarithm of the longest chain; the loop ends
    when a round changes nothing. Grouping is by node after map-side minima, so a node
    with a huge number of edges costs one partial row per task.
    """
    e = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    e = e.where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = (nodes.select("node").unionByName(e.select(F.col("a").alias("node"))).distinct()
              .select("node", F.col("node").alias("label")).checkpoint())
    while True:
        near = (e.join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")), "b")
                .groupBy("a").agg(F.min("near").alias("near")))
        seen = labels.join(near, labels["node"] == near["a"], "left").select(
            "node", "label", F.least("label", "near").alias("low"))
        hooked = (seen.select("node", "label", "low")
                  .unionByName(seen.where(F.col("low") < F.col("label"))
                               .select(F.col("label").alias("node"), F.lit(None).cast(
                                   labels.schema["label"].dataType).alias("label"), "low"))
                  .groupBy("node").agg(F.max("label").alias("old"), F.min("low").alias("low")))
        jump = hooked.select(F.col("node").alias("low"), F.col("low").alias("next"))
        step = hooked.join(jump, "low").select("node", "old", F.least("low", "next").alias("label"))
        step = step.checkpoint()
        changed = step.where(F.col("label") != F.col("old")).limit(1).count()
        labels = step.select("node", "label")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def resolve_roots(links: DataFrame) -> DataFrame:
    """id, root_id, depth: follow parent links to the end by pointer jumping.

    links: ``id`` (unique) and ``parent`` (null, or an id that may or may not exist).
    A parent that is not an id ends the chain. Every round, a node whose pointer
    reaches a finished node finishes; otherwise it jumps to that node's pointer,
    doubling its stride, so chains of any length finish in about log2(length)
    rounds. Nodes on or leading into a cycle never finish and get nulls.
    """
    ids = links.select(F.col("id").alias("parent"))
    linked = links.join(ids, "parent", "left_semi").select("id", F.col("parent").alias("ptr"))
    state = (links.select("id").join(linked, "id", "left")
             .select("id", "ptr",
                     F.when(F.col("ptr").isNotNull(), F.lit(1)).alias("dist"),
                     F.when(F.col("ptr").isNull(), F.col("id")).alias("root"),
                     F.when(F.col("ptr").isNull(), F.lit(0)).alias("depth")))
    state = state.checkpoint()
    while True:
        open_ = state.where(F.col("root").isNull())
        target = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("root").alias("t_root"),
                              F.col("depth").alias("t_depth"))
        moved = open_.join(target, "ptr", "left")
        finished = F.col("t_root").isNotNull()
        moved = moved.select(
            "id",
            F.when(finished, F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(finished, F.lit(None)).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(finished, F.col("t_root")).alias("root"),
            F.when(finished, F.col("dist") + F.col("t_depth")).alias("depth"))
        done = state.where(F.col("root").isNotNull())
        nxt = done.unionByName(moved).checkpoint()
        newly = moved.where(F.col("root").isNotNull()).limit(1).count()
        still_open = nxt.where(F.col("root").isNull()).limit(1).count()
        state = nxt
        if newly == 0 or still_open == 0:
            break
    return state.select("id", F.col("root").alias("root_id"), F.col("depth").cast("int")
                        .alias("depth"))


def spread_risk(nodes: DataFrame, edges: DataFrame, tolerance: float = 0.005, steps: int = 5) -> DataFrame:
    """node, risk: what flows from marked nodes over the links of a graph.

    nodes: ``node`` (unique) and ``start`` (1 for marked nodes, else 0); edges: distinct ``a``, ``b``
    between them, each link once and none to itself. The risks solve risk = start / 2 + half the sum
    over all linked nodes of their risk by their number of links. Every step lets risk flow one link
    further; a round stores the state after ``steps`` of them. Weighted by links, what has yet to
    arrive halves each step, which bounds the error of every single node. Rounds end when it is below
    ``tolerance`` of each node's own risk and no further node is reached. Nodes that no chain of links
    joins to a marked one keep exactly 0.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = both.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("links")).checkpoint()
    flows = both.join(links.withColumnRenamed("node", "a"), "a").select("a", "b", (0.5 / F.col("links")).alias("share")).checkpoint()
    marked = nodes.where(F.col("start") > 0).select("node", (F.col("start") / 2).alias("risk")).checkpoint()
    ahead = marked.join(links, "node").agg(F.sum(F.col("risk") * F.col("risk") / F.col("links"))).first()[0] or 0.0
    risk, reached, left = marked, 0, ahead ** 0.5
    while left > 0:
        for _ in range(steps):
            arrived = flows.join(risk.withColumnRenamed("node", "a"), "a").select(
                F.col("b").alias("node"), (F.col("risk") * F.col("share")).alias("risk"))
            risk = arrived.unionByName(marked).groupBy("node").agg(F.sum("risk").alias("risk"))
            left /= 2
        risk = risk.checkpoint()
        found, weakest = risk.where(F.col("risk") > 0).join(links, "node").agg(
            F.count("*"), F.max(F.sqrt("links") / F.col("risk"))).first()
        if found == reached and left * weakest <= tolerance:
            break
        reached = found
    return nodes.join(risk, "node", "left").select("node", F.coalesce("risk", F.lit(0.0)).alias("risk"))
