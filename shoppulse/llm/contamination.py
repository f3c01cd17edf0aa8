"""Benchmark contamination: training passages that copy, edit or paraphrase test items.

A passage can only reach the threshold if it holds a known number of its item's words. So each
item's most common words, up to a part of that number, can be ignored without losing a leak: its
other words are rare seeds, which are looked up in every document while it is read. Where enough
seeds of one item lie close together, the passage around them is cut out and aligned with the
item word by word (Smith-Waterman), which tolerates changed, added and lost words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.llm.shingles import slices, word_hashes
from shoppulse.session import ship_package

#: Shorter items are too common as phrases to prove a leak and match nothing.
LEAST_WORDS = 4
#: Of the words that a leak must hold, this part is spared by leaving out each item's most common ones.
IGNORED = 0.7
#: Alignment score, as a share of a verbatim copy's, from which a passage is a leak.
LEAK_SCORE = 0.5
#: Items are matched in blocks of at most this many, so that what each task receives is bounded.
BLOCK_ITEMS = 20_000
#: Score of an equal word, a changed word, and an added or lost word.
MATCH, CHANGE, GAP = 1.0, -0.5, -0.5


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment score, and the aligned words' first index and end in the passage."""
    n = len(passage)
    row, origin = np.zeros(n + 1), np.arange(n + 1)
    steps = GAP * np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, CHANGE)
        above = row[1:] + GAP
        cells = np.concatenate(([0.0], np.maximum(np.maximum(diagonal, above), 0.0)))
        begun = np.concatenate(([0], np.where(diagonal >= above, origin[:-1], origin[1:])))
        begun = np.where(cells > 0, begun, np.arange(n + 1))
        lifted = cells - steps
        peak = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted >= peak, np.arange(n + 1), 0))
        row, origin = peak + steps, begun[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(origin[end]), end)
    return best


def longest_passage(count: int | np.ndarray, threshold: float) -> int | np.ndarray:
    """Most words over which a passage that reaches the threshold can spread an item of ``count`` words."""
    return np.ceil(count * (1 + MATCH * (1 - threshold) / -GAP)).astype(np.int64)


def _item_blocks(items: pd.DataFrame, key: str, text: str, threshold: float) -> Iterator[dict]:
    """Word hashes of the items, in blocks."""
    for at in range(0, len(items), BLOCK_ITEMS):
        block = items.iloc[at:at + BLOCK_ITEMS]
        words, owner, _, _ = word_hashes([t.encode("utf-8", "surrogatepass") for t in block[text]])
        counts = np.bincount(owner, minlength=len(block))
        yield {"keys": block[key].to_numpy(), "words": words, "owner": owner, "ends": np.cumsum(counts), "counts": counts,
               "reach": longest_passage(counts, threshold), "least": np.ceil(threshold * counts - 1e-9).astype(np.int64)}


def rare_seeds(block: dict, held: pd.Series) -> dict:
    """The block with its seeds, sorted, the item of each, and how many of them a leak of the item holds at least.

    Words are ranked by how many items and documents hold them; ``held`` has the documents of each.
    """
    seeds = pd.DataFrame({"item": block["owner"], "seed": block["words"]}).groupby(["item", "seed"], as_index=False).size()
    seeds = seeds[block["counts"][seeds["item"]] >= LEAST_WORDS]
    seeds["common"] = seeds.groupby("seed")["item"].transform("size") + seeds["seed"].map(held).fillna(0)
    seeds = seeds.sort_values(["item", "common", "seed"], ascending=[True, False, True])
    least = block["least"]
    ignored = seeds.groupby("item")["size"].cumsum() <= (least * IGNORED).astype(np.int64)[seeds["item"]]
    lost = np.bincount(seeds["item"][ignored], weights=seeds["size"][ignored], minlength=len(least)).astype(np.int64)
    seeds = seeds[~ignored].sort_values("seed", kind="stable")
    return block | {"seeds": seeds["seed"].to_numpy(), "item": seeds["item"].to_numpy(), "need": np.maximum(least - lost, 1)}


def _lookup(seeds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the words that are among the sorted seeds, and the range of equal seeds of each."""
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[seeds >> np.uint64(44)] = True
    hit = np.flatnonzero(maybe[words >> np.uint64(44)])
    low, high = (np.searchsorted(seeds, words[hit], side=side) for side in ("left", "right"))
    return hit[high > low], low[high > low], high[high > low]


def _passages(block: dict, ids: list, texts: list[bytes]) -> Iterator[tuple]:
    """Passages of the texts with enough seeds of one item: text, item's place in the block, first word, words."""
    words, owner, _, _ = word_hashes(texts)
    hit, low, high = _lookup(block["seeds"], words)
    times = high - low
    item = block["item"][np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    word = np.repeat(hit, times)
    order = np.lexsort((word, item, owner[word]))
    item, word = item[order], word[order]
    last = np.arange(len(word)) + block["need"][item] - 1
    begun = np.flatnonzero(last < len(word))
    last = last[begun]
    close = ((item[last] == item[begun]) & (owner[word[last]] == owner[word[begun]])
             & (word[last] - word[begun] < block["reach"][item[begun]]))
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    done = (-1, -1, 0)
    for k in begun[close]:
        text, reach = owner[word[k]], int(block["reach"][item[k]])
        if done[:2] == (text, item[k]) and word[k] + reach <= done[2]:
            continue
        begin = ends[text - 1] if text else 0
        start, end = max(word[k] - reach, begin), min(word[k] + 2 * reach, ends[text])
        done = (text, item[k], word[k] + 2 * reach)
        yield ids[text], item[k], int(start - begin), words[start:end]


def _leaks(block: dict, ids: list, texts: list[bytes], threshold: float) -> Iterator[tuple]:
    """Passages that score at least the threshold: text, item, score, first word, end."""
    for text, item, start, passage in _passages(block, ids, texts):
        end, count = block["ends"][item], block["counts"][item]
        words = block["words"][end - count:end]
        if np.isin(words, passage).sum() / count < threshold:
            continue  # even with all shared words in line, the score stays below the threshold
        value, first, last = align(words, passage)
        score = value / (MATCH * count)
        if score >= threshold:
            yield text, block["keys"][item], score, start + first, start + last


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", threshold: float = LEAK_SCORE) -> DataFrame:
    """Documents that hold a benchmark item: key, item key, score, first_word, end_word.

    One row per document and item, for the passage that scores highest; ``score`` is the
    alignment score as a share of the item's own length. Null and empty texts on either
    side, and items of fewer than LEAST_WORDS words, match nothing; repeated items match
    each on their own. Every passage is judged by itself, whatever other documents hold.
    """
    spark = documents.sparkSession
    ship_package(spark)
    doc_kind = documents.schema[key].dataType.simpleString()
    item_kind = benchmark.schema[item_key].dataType.simpleString()
    items = benchmark.where(F.col(item_text).isNotNull()).select(item_key, item_text)
    scored = spark.createDataFrame([], f"`{key}` {doc_kind}, `{item_key}` {item_kind}, score double, "
                                       "first_word long, end_word long")
    for block in _item_blocks(_in_order(items, item_key), item_key, item_text, threshold):
        block = rare_seeds(block, _documents_with(documents.select(text), np.unique(block["words"])))
        scored = scored.unionByName(
            _scan(documents.select(key, text), spark.sparkContext.broadcast(block), scored.schema, threshold))
    return (scored.groupBy(key, item_key)
            .agg(F.max(F.struct("score", -F.col("first_word"), F.col("end_word"))).alias("top"))
            .select(key, item_key, "top.score", (-F.col("top.col2")).alias("first_word"), "top.end_word"))


def _in_order(items: DataFrame, key: str) -> pd.DataFrame:
    """The test items on Spark's driver: a benchmark is small, and it is sent out in blocks."""
    return items.toPandas().sort_values(key, kind="stable").reset_index(drop=True)


def _documents_with(texts: DataFrame, seeds: np.ndarray) -> pd.Series:
    """How often the texts hold each of the sorted seeds; at most one number for each comes back."""
    known = texts.sparkSession.sparkContext.broadcast(seeds)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(known.value), dtype=np.int64)
        for batch in batches:
            for _, part in slices(enumerate(batch.iloc[:, 0])):
                words, _, _, _ = word_hashes(part)
                _, low, _ = _lookup(known.value, words)
                total += np.bincount(low, minlength=len(total))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"seed": found, "n": total[found]})

    counts = texts.mapInPandas(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toPandas()
    return pd.Series(counts["n"].to_numpy(), index=seeds[counts["seed"].to_numpy()])


def _scan(documents: DataFrame, block, columns: StructType, threshold: float) -> DataFrame:
    def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts in slices(zip(batch.iloc[:, 0].tolist(), batch.iloc[:, 1].tolist())):
                yield pd.DataFrame(list(_leaks(block.value, ids, texts, threshold)), columns=columns.names)

    return documents.mapInPandas(leaks, columns)


def drop_contaminated(documents: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are."""
    return documents.join(leaks.select(key).distinct(), key, "left_anti").select(documents.columns)
