"""Shards of near equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by side. The key
that splits two shards is found by counting the exact bytes below candidate keys in all
partitions at once and narrowing the candidates until the count is near enough. Only then
do the documents move, once, to their shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import ship_package

#: A splitter may miss its share by this part of a shard's bytes.
TOLERANCE = 0.002
#: Equal texts stay in one shard unless that moves a splitter by more than this part of a shard.
KEEP_TOGETHER = 0.05
#: Bytes a document takes besides its text.
OVERHEAD_BYTES = 16
#: Candidate keys per splitter and round.
PROBES = 31
#: A shard is sorted in parts of about this many rows.
PART_ROWS = 500_000

_TOP = 1 << 63
_GROUP = 1 << 32


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and its overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD_BYTES


def order_key(text: Column, key: Column) -> Column:
    """A non-negative long: 31 bits of the text's hash, then 32 bits of the key's."""
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 33)
    return F.shiftleft(high, 32).bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(_GROUP - 1)))


def count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a ``sort_key`` below each probe; probes are ascending."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            cell = np.searchsorted(probes, batch["sort_key"].to_numpy(), side="right")
            np.add.at(sizes, cell, batch["size"].to_numpy())
            rows += np.bincount(cell, minlength=len(rows))
        found = np.flatnonzero(rows)
        yield pd.DataFrame({"cell": found, "bytes": sizes[found], "n": rows[found]})

    sums = (keys.select("sort_key", "size").mapInPandas(count, "cell long, bytes long, n long")
            .groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).collect())
    sizes, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
    for r in sums:
        sizes[r["cell"]], rows[r["cell"]] = r["bytes"], r["n"]
    return np.cumsum(sizes)[:-1], np.cumsum(rows)[:-1]


def find_splitters(keys: DataFrame, goals: np.ndarray, tolerance: float) -> np.ndarray:
    """For each number of bytes in ``goals`` (ascending), a key with about that many below it.

    Every round counts below evenly spread candidates between the nearest known keys. A
    splitter is done when its count is within the tolerance or only one row is left between.
    """
    known = {0: (0, 0), _TOP - 1: None}
    known[_TOP - 1] = tuple(int(x[0]) for x in count_below(keys, np.array([_TOP - 1])))
    while True:
        edges = sorted(known)
        counts = np.array([known[e][0] for e in edges])
        probes, out = set(), []
        for goal in goals:
            at = int(np.clip(np.searchsorted(counts, goal, side="left"), 1, len(edges) - 1))
            low, high = edges[at - 1], edges[at]
            nearest = min((low, high), key=lambda e: abs(known[e][0] - goal))
            out.append(nearest)
            if (abs(known[nearest][0] - goal) > tolerance and known[high][1] - known[low][1] > 1
                    and high - low > 1):
                step = max(1, (high - low) // (PROBES + 1))
                probes.update(range(low + step, high, step))
        probes = np.array(sorted(probes - known.keys()), dtype=np.int64)
        if not len(probes):
            return np.array(out, dtype=np.int64)
        for probe, *below in zip(probes.tolist(), *count_below(keys, probes)):
            known[probe] = (int(below[0]), int(below[1]))


def shard_splitters(keys: DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys at which a new shard begins, and those at which a new sorted part begins."""
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = total / shards
    parts = max(1, -(-rows // (shards * PART_ROWS)))
    goals = np.arange(1, shards * parts) * (total / (shards * parts))
    every = find_splitters(keys, goals, TOLERANCE * share)
    starts = every[parts - 1::parts]
    edges = np.unique(np.concatenate([starts // _GROUP * _GROUP, np.minimum(starts // _GROUP + 1, _GROUP // 2 - 1) * _GROUP]))
    below = dict(zip(edges.tolist(), count_below(keys, edges)[0].tolist())) if len(edges) else {}
    kept = []
    for start, goal in zip(starts.tolist(), goals[parts - 1::parts]):
        near = [e for e in (start // _GROUP * _GROUP, (start // _GROUP + 1) * _GROUP) if e in below]
        edge = min(near, key=lambda e: abs(below[e] - goal), default=start)
        kept.append(edge if near and abs(below[edge] - goal) <= KEEP_TOGETHER * share else start)
    return np.maximum.accumulate(np.array(kept, dtype=np.int64)), every


def assign_shards(documents: DataFrame, keys: DataFrame, shards: int) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 in each shard) to documents.

    ``documents`` and ``keys`` hold ``sort_key`` and ``size`` of the same rows; ``keys`` is
    read once per counting round and should be a narrow stored table. A document larger than
    a shard's share fills its shard, and others may stay empty. ``sort_key`` is dropped.
    """
    ship_package(documents.sparkSession)
    starts, parts = shard_splitters(keys, shards)

    @F.pandas_udf("shard int, part int")
    def place(sort_key: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"shard": np.searchsorted(starts, sort_key, side="right").astype("int32"),
                             "part": np.searchsorted(parts, sort_key, side="right").astype("int32")})

    counts = (keys.select(place("sort_key").alias("at")).groupBy("at.shard", "at.part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")))
    placed = documents.withColumn("_at", place("sort_key"))
    inside = Window.partitionBy("_at.shard", "_at.part").orderBy("sort_key", "size")
    before = counts.select(F.struct("shard", "part").alias("_cell"), "before")
    numbered = placed.withColumn("_row", F.row_number().over(inside) - 1)
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("sort_key", "shard", "slot")]
    return (numbered.join(F.broadcast(before), (F.col("_at.shard") == F.col("_cell.shard"))
                          & (F.col("_at.part") == F.col("_cell.part")))
            .select(*kept, F.col("_at.shard").alias("shard"), (F.col("before") + F.col("_row")).alias("slot")))
