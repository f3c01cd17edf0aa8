"""Passages that repeat anywhere in a corpus, found level by level.

A passage of WINDOW words can only repeat if its parts do. So short windows are compared
first; those that repeat are extended to twice their length and compared again, until none is
left or they have the full length. At the first level one short window stands for every
passage that holds it, chosen by the smallest hash in the passage, so equal passages are stood
for by equal windows and about one word in fourteen starts one. Where all that surrounds a
short window repeats with it, its passages are settled without being extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.llm.shingles import mix, slices, word_hashes
from shoppulse.session import job_dir, ship_package

#: Words of a passage, and the fewest words to begin with.
WINDOW = 35
LEAST_WORDS = 8

_BASE = 0xD6E8FEB86659FD93


def level_lengths(window: int) -> list[int]:
    """Window lengths from the first level to the last, each at most twice the one before."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= LEAST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class WordRanges:
    """Hashes of any ranges of words, in constant time each."""

    def __init__(self, words: np.ndarray) -> None:
        powers, inverse = (np.full(len(words) + 1, b % (1 << 64), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        powers[0] = inverse[0] = 1
        self.back = np.multiply.accumulate(inverse)
        self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * np.multiply.accumulate(powers)[:-1])))

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start] + np.asarray(length).astype(np.uint64))


def short_windows(ranges: WordRanges, owner: np.ndarray, window: int, length: int) -> tuple[np.ndarray, ...]:
    """The short windows that stand for all passages: hash, first passage's start, passages, their common hash.

    A short window stands for neighbouring passages; the last hash is that of all words they cover.
    """
    count, wide = len(owner) - window + 1, window - length + 1
    if count <= 0:
        return (np.zeros(0, dtype=np.uint64), *[np.zeros(0, dtype=np.int64)] * 2, np.zeros(0, dtype=np.uint64))
    grams = ranges.hashes(np.arange(len(owner) - length + 1), length)
    chosen = np.lib.stride_tricks.sliding_window_view(grams, wide).argmin(axis=1) + np.arange(count)
    whole = np.flatnonzero(owner[:count] == owner[window - 1:])
    first = np.flatnonzero(np.diff(chosen[whole], prepend=-1))
    passages = np.diff(np.append(first, len(whole)))
    starts = whole[first]
    return grams[chosen[starts]], starts, passages, ranges.hashes(starts, passages + window - 1)


def _first_words(owner: np.ndarray, texts: int) -> np.ndarray:
    return np.searchsorted(owner, np.arange(texts))


def _keyed(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The documents with doc, check and body, which tell apart texts that share a key."""
    body = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.xxhash64(key).alias("doc"), F.crc32(body.cast("binary")).alias("check"),
                            F.col(key).alias("key"), body.alias("body"))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """Repeated passages of ``documents`` (doc, check, body): doc, check, start, passages, which.

    Of the ``passages`` that begin at word ``start`` and the words after it, ``which`` lists those
    that repeat, from 0; null stands for all.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "repeats")
    first, *longer = level_lengths(window)
    levels = [f"words_{n}" for n in longer]

    def stand_ins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, texts in slices(zip(range(len(batch)), batch["body"].to_pylist())):
                words, owner, _, _ = word_hashes(texts, fold_case=False)
                gram, start, passages, around = short_windows(WordRanges(words), owner, window, first)
                of = owner[start]
                at = pa.array(np.asarray(places)[of])
                yield pa.RecordBatch.from_pydict({
                    "doc": batch["doc"].take(at), "check": batch["check"].take(at),
                    "start": _long(start - _first_words(owner, len(texts))[of]), "passages": _long(passages),
                    "gram": _long(gram), "around": _long(around)})

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch["marks"].to_pylist()
            for places, texts in slices(zip(range(len(batch)), batch["body"].to_pylist())):
                words, owner, _, _ = word_hashes(texts, fold_case=False)
                ranges, begin = WordRanges(words), _first_words(owner, len(texts))
                found = [(m["gram"], m["around"], m["weight"], begin[k] + m["start"], m["passages"])
                         for k, place in enumerate(places) for m in marks[place]]
                gram, around, weight, start, passages = np.array(found, dtype=np.int64).reshape(-1, 5).T
                which = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
                at = np.repeat(start, passages) + which
                yield pa.RecordBatch.from_pydict({
                    "gram": _long(np.repeat(gram, passages)), "around": _long(np.repeat(around, passages)),
                    "weight": _long(np.repeat(weight, passages)), "which": _long(which),
                    **{level: _long(ranges.hashes(at, n)) for level, n in zip(levels, longer)}})

    (documents.select("doc", "check", "body")
     .mapInArrow(stand_ins, "doc long, check long, start long, passages long, gram long, around long")
     .write.parquet(f"{folder}/short"))
    short = spark.read.parquet(f"{folder}/short")
    repeated = (short.groupBy("gram").agg(F.count("*").alias("_n"), (F.min("around") != F.max("around")).alias("open"))
                .where(F.col("_n") > 1).drop("_n"))
    short.join(repeated, "gram").write.parquet(f"{folder}/repeated")
    short = spark.read.parquet(f"{folder}/repeated")

    # Short windows with equal surroundings are extended once, with their number as weight.
    alike = short.where("open").groupBy("gram", "around").agg(
        F.count("*").alias("weight"), F.min(F.struct("doc", "check", "start", "passages")).alias("one"))
    marks = alike.groupBy("one.doc", "one.check").agg(F.collect_list(F.struct(
        "gram", "around", "weight", F.col("one.start").alias("start"), F.col("one.passages").alias("passages"))).alias("marks"))
    (documents.join(marks, ["doc", "check"]).select("body", "marks")
     .mapInArrow(extend, ", ".join(f"{c} long" for c in ["gram", "around", "weight", "which", *levels]))
     .write.parquet(f"{folder}/extended"))
    passages = spark.read.parquet(f"{folder}/extended")
    for level in levels:
        twice = passages.groupBy("gram", level).agg(F.sum("weight").alias("_n")).where(F.col("_n") > 1)
        passages = passages.join(twice, ["gram", level], "left_semi")
    some = passages.groupBy("gram", "around").agg(F.collect_set("which").alias("which"))
    columns = ["doc", "check", "start", "passages"]
    return (short.where(~F.col("open")).select(*columns, F.lit(None).cast("array<long>").alias("which"))
            .unionByName(short.where("open").join(some, ["gram", "around"]).select(*columns, "which")))


def remove_repeats(documents: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a passage of ``window`` words which also begins anywhere else.

    Returns one row per document: the key, n_words, n_removed and the kept words joined by single
    spaces (text). Words are compared exactly. A passage that repeats inside one document counts
    too, also where it overlaps itself. Null and short texts lose nothing; rows that repeat whole
    are copies of each other and lose all their passages.
    """
    ship_package(documents.sparkSession)
    keyed = _keyed(documents, key, text)
    spans = repeated_spans(keyed, window).groupBy("doc", "check").agg(
        F.collect_list(F.struct("start", "passages", "which")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for raw, spans in zip(batch["body"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                words = raw.split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans or []:
                    for k in range(span["passages"]) if span["which"] is None else span["which"]:
                        edges[span["start"] + k] += 1
                        edges[span["start"] + k + window] -= 1
                stay = np.cumsum(edges)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(compress(words, stay.tolist())))
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "text": pa.array(kept, pa.binary()).cast(pa.string())})

    schema = T.StructType([T.StructField("key", documents.schema[key].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return (keyed.join(spans, ["doc", "check"], "left").select("key", "body", "spans")
            .mapInArrow(cut, schema).withColumnRenamed("key", key))
