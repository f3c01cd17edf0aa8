"""A Merkle manifest: one digest that vouches for a whole table, and a proof for every row.

Rows are the leaves of one tree per source; the sources' roots are the leaves of a last tree.
Digests travel by time-forward processing: nodes are labelled by level and place, and a
priority queue ordered by label hands each node the digests of its children. A second sweep
in reverse order hands each node the siblings on its way to the root. The queue is external:
Spark's shuffle keeps and sorts what is sent between blocks of BLOCK_LEAVES labels, and a task
holds the queue of one block at a time.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.llm.ordering import number_rows
from shoppulse.session import job_dir, ship_package

#: Consecutive nodes that share a parent.
FANOUT = 3
#: Levels that a task climbs before digests are exchanged, and the nodes below them.
BLOCK_LEVELS = 7


def digest(parts: list[str]) -> str:
    """The lower-case hex SHA-256 of the parts in a row."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """A leaf: the SHA-256 of every value with its length in bytes before it, or ``-`` for null.

    The lengths keep apart rows whose values only differ in where one ends.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def climb(digests: list[str], levels: int | None) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest ``levels`` above the given nodes (None: where one is left), and each node's children."""
    runs: dict[tuple[int, int], list[str]] = {}
    top, width = digests[0], len(digests)
    if levels is None:
        levels = 0
        while width > 1:
            width, levels = -(-width // FANOUT), levels + 1
    queue = [(1, k // FANOUT, k, d) for k, d in enumerate(digests)] if levels else []
    while queue:
        level, place = queue[0][:2]
        run = []
        while queue and queue[0][:2] == (level, place):
            run.append(heappop(queue)[3])
        runs[level, place] = run
        top = digest(run)
        if level < levels:
            heappush(queue, (level + 1, place // FANOUT, place, top))
    return top, runs


def descend(runs: dict[tuple[int, int], list[str]], above: str, leaves: int) -> list[str]:
    """The path of every leaf, given its block's own path: the reversed sweep."""
    paths = [above] * leaves
    queue = [(-level, -place, above) for level, place in runs if (level + 1, place // FANOUT) not in runs]
    heapify(queue)
    while queue:
        level, place, path = heappop(queue)
        run = runs[-level, -place]
        for k, _ in enumerate(run):
            step = f"{''.join(run[:k])}.{''.join(run[k + 1:])}"
            longer, child = f"{step}/{path}" if path else step, -place * FANOUT + k
            if level == -1:
                paths[child] = longer
            else:
                heappush(queue, (level + 1, -child, longer))
    return paths


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** levels))


def _build(nodes: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """The nodes (tree, place, size, digest) after every exchange; in the last, each tree has one."""
    block = FANOUT ** levels

    def rise(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        top, _ = climb(rows["digest"].to_pylist(), levels if size > block else None)
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1],
                         "size": [-(-size // block)], "digest": [top]})

    passes, most = [nodes], 2
    while most > 1:
        path = f"{folder}/{len(passes)}"
        (_in_blocks(passes[-1].select("tree", "place", "size", "digest"), levels).groupBy("tree", "block")
         .applyInArrow(rise, "tree string, place long, size long, digest string").write.parquet(path))
        passes.append(nodes.sparkSession.read.parquet(path))
        most = passes[-1].agg(F.max("size")).first()[0] or 0
    return passes


def _with_paths(passes: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The first pass's nodes with their path and what else ``above`` tells of each tree (tree, path, ...)."""
    told = [c for c in above.columns if c != "tree"]

    def fall(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        _, runs = climb(rows["digest"].to_pylist(), levels if rows["size"][0].as_py() > FANOUT ** levels else None)
        for name in told:
            value = top[name][0].as_py()
            rows = rows.append_column(name, pa.array(
                descend(runs, value, len(rows)) if name == "path" else [value] * len(rows), pa.string()))
        return rows.drop_columns("block")

    found = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(passes[:-1]):
        schema = T.StructType([*nodes.schema, *[T.StructField(name, T.StringType()) for name in told]])
        found = (_in_blocks(nodes, levels).groupBy("tree", "block")
                 .cogroup(found.select("tree", F.col("place").alias("block"), *told).groupBy("tree", "block"))
                 .applyInArrow(fall, schema))
    return found


def manifest(leaves: DataFrame, key: str = "doc_id", source: str = "source", leaf: str = "leaf",
             levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add subroot, root and path to every leaf.

    Leaves are ordered by key (null first), then by digest, so repeated rows are leaves of their
    own; sources are ordered bytewise, null first. Every FANOUT neighbours have one parent, also
    a last one alone, until one node is left. ``path`` holds the siblings up to the root, one step
    per level, parted by ``/``: those before the node, a dot, those after it. A single leaf is its
    own root and has an empty path. An empty table has no root. Columns of ``leaves`` that are
    named like those added, or digest, tree, place, size or block, are left out. A task climbs
    ``levels`` levels at a time; the result does not depend on it.
    """
    spark = leaves.sparkSession
    ship_package(spark)
    folder = job_dir(spark, "manifest")
    own = {"subroot", "root", "path", "digest", "tree", "place", "size", "block"}
    kept = [c for c in leaves.columns if c.lower() not in own]
    named = leaves.select(*[F.col(f"`{c}`") for c in kept], F.col(leaf).alias("digest"),
                          F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree"))
    number_rows(named, "tree", [key, "digest"], f"{folder}/sorted").write.parquet(f"{folder}/leaves")
    trees = _build(spark.read.parquet(f"{folder}/leaves"), f"{folder}/nodes", levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    number_rows(subroots, "tree", ["of"], f"{folder}/subroots").write.parquet(f"{folder}/sources")
    tops = _build(spark.read.parquet(f"{folder}/sources"), f"{folder}/tops", levels)
    above = _with_paths(tops, tops[-1].select("tree", F.lit("").alias("path"), F.col("digest").alias("root")), levels)
    above = above.select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _with_paths(trees, above, levels).select(*[F.col(f"`{c}`") for c in kept], "subroot", "root", "path")


def siblings_digest(path: Column) -> Column:
    """The SHA-256 of all siblings on a path, from the leaf up."""
    return F.sha2(F.translate(path, "./", "").cast("binary"), 256)


def _fold(leaf: str, path: str) -> str:
    for step in path.split("/") if path else []:
        before, after = step.split(".")
        leaf = digest([before, leaf, after])
    return leaf


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to; a changed row leads elsewhere."""

    @F.pandas_udf("string")
    def fold(leaves: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([_fold(*pair) for pair in zip(leaves, paths)], dtype="object")

    return fold(leaf, path)
