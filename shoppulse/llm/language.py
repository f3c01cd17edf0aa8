"""Language identification with spans for mixed-language text.

A word's script narrows the languages it can belong to. Every remaining language scores
the word by its letter trigrams, and a Viterbi pass with a penalty for each switch labels
the words, so that a text falls into few spans of one language each. The text's language
is the one whose spans hold the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.samples import per_class_sample
from shoppulse.session import ship_package

#: The answer for a text without letters.
UNDETERMINED = "und"
#: Labelled documents per language used to fit the model.
SAMPLE_PER_LANGUAGE = 1500
#: Log-probability given up at each change of language between two words.
SWITCH_PENALTY = 12.0
#: A language may claim words of a script that makes up this share of its letters.
SCRIPT_SHARE = 0.01

#: First code point of each script's main Unicode ranges; 0 stands for other letters.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "other", 0x0E00: "Thai",
    0x0E80: "other", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1380: "other",
    0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana", 0x3100: "other",
    0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han",
    0xFB00: "other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))

_BUCKETS = 1 << 16
_LIMIT = 1 << 17


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts: their text's index, place, letters, script and trigrams."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    trigrams: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Runs of letters of every text, lower-cased, with one trigram bucket per letter."""
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    sizes = np.array([len(c) + 1 for c in codes])
    data = np.zeros(int(sizes.sum()) + 1, dtype=np.uint32)
    begin = np.cumsum(sizes) - sizes + 1
    for at, code in zip(begin, codes):
        data[at:at + len(code)] = code
    is_letter = _letters()[data]
    is_letter[0] = False
    lower = np.where((data >= 65) & (data <= 90) | (data >= 0xC0) & (data <= 0xDE), data + 32, data)
    lower = np.where(is_letter, lower, 0).astype(np.uint64)
    edge = np.flatnonzero(np.diff(is_letter, append=False))
    starts, ends = edge[0::2] + 1, edge[1::2] + 1
    at = np.flatnonzero(is_letter)
    after = np.append(lower, np.uint64(0))[at + 1]
    key = (lower[at - 1] * np.uint64(0x9E3779B1) + lower[at]) * np.uint64(0x85EBCA77) + after
    buckets = (key * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)
    ranges = np.array(list(SCRIPT_STARTS))
    names = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])
    script = names[np.searchsorted(ranges, data[starts], side="right") - 1]
    owner = np.searchsorted(begin, starts, side="right") - 1
    return Words(owner, starts - begin[owner], ends - starts, script, buckets.astype(np.int64))


def _pieces(texts: list[str], limit: int = _LIMIT) -> Iterator[tuple[int, list[str]]]:
    """The texts in slices of about ``limit`` characters, each with its first index."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield first, texts[first:k + 1]
            first, size = k + 1, 0
    if first < len(texts):
        yield first, texts[first:]


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities per language, and the scripts each language uses."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """One row per word: its log-probability in each language, relative to the best.

        Languages that do not use the word's script fall far behind; a script that no
        language uses tells nothing and scores all alike.
        """
        if not len(words.owner):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        offsets = np.cumsum(words.length) - words.length
        scores = np.add.reduceat(self.table[words.trigrams], offsets, axis=0)
        known = self.scripts[words.script]
        scores -= np.where(known | ~known.any(axis=1, keepdims=True), 0, 50).astype(np.float32)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -50)


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, over texts laid end to end.

    ``counts`` holds each text's number of words. All texts advance together, longest
    first, so one array step serves every text that still has words.
    """
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    starts = (np.cumsum(counts) - counts)[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    came = np.zeros(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(counts), scores.shape[1]), dtype=np.float32)
    for t in range(steps):
        n = active[t]
        now = best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        at = starts[:n] + t
        came[at] = np.where(switched > now, top[:, None], own)
        now = np.maximum(now, switched) + scores[at]
        best[:n] = now - now.max(axis=1, keepdims=True)
    path = np.zeros(len(scores), dtype=np.int16)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def label_words(model: LanguageModel, texts: list[str],
                penalty: float = SWITCH_PENALTY) -> tuple[Words, np.ndarray]:
    """Words of the texts (without trigrams) and each word's language index."""
    parts, scores = [], []
    for first, piece in _pieces(texts):
        words = split_words(piece)
        scores.append(model.word_scores(words))
        parts.append((words.owner + first, words.start, words.length, words.script))
    owner, start, length, script = (np.concatenate(x) for x in zip(*parts))
    counts = np.bincount(owner, minlength=len(texts))
    path = viterbi(np.concatenate(scores), counts, penalty)
    return Words(owner, start, length, script, np.zeros(0, dtype=np.int64)), path


def fit_language_model(documents: DataFrame, text: str = "text", lang: str = "lang",
                       key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn trigram and script frequencies from labelled documents.

    At most about ``per_language`` documents of each language are read, whole. Rows with
    a null label or text teach nothing. Without any labelled text the model knows no language.
    """
    ship_package(documents.sparkSession)
    sample = per_class_sample(documents.where(F.col(text).isNotNull()).select(text, lang, key),
                              lang, key, per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby(lang):
                for _, piece in _pieces(rows[text].tolist()):
                    words = split_words(piece)
                    scripts = np.bincount(words.script, weights=words.length, minlength=len(SCRIPTS))
                    bins = np.concatenate((np.bincount(words.trigrams, minlength=_BUCKETS), scripts))
                    found = np.flatnonzero(bins)
                    yield pd.DataFrame({"lang": name, "bin": found, "n": bins[found].astype(np.int64)})

    bins = (sample.select(text, lang).mapInPandas(count, "lang string, bin long, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(bins["lang"].unique())
    counts = np.zeros((_BUCKETS + len(SCRIPTS), len(languages)))
    counts[bins["bin"], bins["lang"].map(languages.index)] = bins["n"]
    grams, scripts = counts[:_BUCKETS] + 0.1, counts[_BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         scripts >= SCRIPT_SHARE * scripts.sum(axis=0))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add lang_pred and score to every document; its other columns pass through.

    ``score`` is the share of the text's letters in spans of the predicted language whose
    script that language uses. A null text, or one without letters, is ``und`` with 0, and so
    is every text if the model knows no language.
    """
    if not model.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        found, scores = [], []
        for _, piece in _pieces(texts.fillna("").tolist(), 16 * _LIMIT):
            words, path = label_words(model, piece, penalty)
            shape = (len(piece), len(model.languages))
            cell = words.owner * shape[1] + path
            letters = np.bincount(cell, words.length, shape[0] * shape[1]).reshape(shape)
            sure = np.bincount(cell, words.length * model.scripts[words.script, path],
                               shape[0] * shape[1]).reshape(shape)
            total = letters.sum(axis=1)
            top = letters.argmax(axis=1)
            found.append(names[np.where(total > 0, top, shape[1])])
            scores.append(sure[np.arange(shape[0]), top] / np.maximum(total, 1))
        return pd.DataFrame({"lang_pred": np.concatenate(found) if found else [],
                             "score": np.concatenate(scores) if scores else []})

    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    return (documents.select(*rest, identify(F.col(text)).alias("_language"))
            .select(*rest, "_language.lang_pred", "_language.score"))


def language_spans(documents: DataFrame, model: LanguageModel, text: str = "text",
                   key: str = "doc_id", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The single-language spans of every text: key, lang, first character and end.

    Texts without letters have no spans.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, rows = batch[key].tolist(), []
            for first, piece in _pieces(batch[text].fillna("").tolist()):
                words, path = label_words(shared.value, piece, penalty)
                for (owner, lang), run in groupby(range(len(path)),
                                                  lambda k: (words.owner[k], path[k])):
                    run = list(run)
                    rows.append((keys[first + owner], shared.value.languages[lang],
                                 int(words.start[run[0]]), int(words.start[run[-1]] + words.length[run[-1]])))
            yield pd.DataFrame(rows, columns=[key, "lang", "start", "end"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInPandas(spans, f"`{key}` {kind}, lang string, start long, end long")
