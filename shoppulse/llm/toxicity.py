"""Toxicity scores from a subsequence string kernel over words.

Two words are alike if they share subsequences of three letters, each weighed by how
tightly its letters stand together. An insult keeps most of that likeness when letters are
put between its own, when it is spelled with dots or spaces, or when it takes another
ending. A support vector machine on Nyström features (likeness to a set of landmark words)
scores words, and a text is as toxic as its most toxic word. The kernel is an inner product
over letter triples, so the fitted machine folds into one weight per triple.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from string import punctuation
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.samples import per_class_sample
from shoppulse.session import ship_package

#: Labelled documents per class used to fit the model.
SAMPLE_PER_CLASS = 1500
#: Landmark words of the Nyström map.
LANDMARKS = 160
#: Weight lost by a subsequence for each letter it spans.
DECAY = 0.7
#: Longer words are read in overlapping windows of this many letters.
WINDOW = 12

_PAD = 31
_CACHE_WORDS = 300_000
_TEXTS_AT_ONCE = 64
_TRIPLES = [(i, j, k, DECAY ** (k - i)) for i, j, k in combinations(range(WINDOW), 3)]
_NORMS = np.sqrt([max(sum(w * w for *_, k, w in _TRIPLES if k < n), 1e-9) for n in range(WINDOW + 1)])
#: Three or more single characters set apart by single spaces, as in a spelled-out word.
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


@cache
def _letter_codes() -> np.ndarray:
    """Codes below 31 of letters by code point, without accents and case; else 255.

    Neighbouring letters of any other alphabet get different codes too, so its words can be told apart.
    """
    codes = np.full(0x3000, 255, dtype=np.uint8)
    for c in range(len(codes)):
        if chr(c).isalpha():
            base = normalize("NFKD", chr(c))[0].lower()
            codes[c] = ord(base) - 97 if "a" <= base <= "z" else ord(base) % _PAD
    return codes


def windows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all windows of the words, their lengths, and each window's word."""
    data = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(data < 0x3000, _letter_codes()[np.minimum(data, 0x2FFF)], data % _PAD)
    owner = np.cumsum(data == 10) - (data == 10)
    letter = codes < _PAD
    codes, owner = codes[letter], owner[letter]
    counts = np.bincount(owner, minlength=len(words))
    first = np.cumsum(counts) - counts
    pieces = np.maximum(-(-(counts - WINDOW) // (WINDOW // 2)), 0) + 1
    word = np.repeat(np.arange(len(words)), pieces)
    shift = (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (WINDOW // 2)
    lengths = np.clip(counts[word] - shift, 0, WINDOW)
    place = first[word][:, None] + shift[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < lengths[:, None]
    padded = np.append(codes, _PAD)
    return np.where(inside, padded[np.minimum(place, len(codes))], _PAD), lengths, word


def triple_weights(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The explicit kernel features of a few windows, one row each."""
    out = np.zeros((len(codes), 1 << 15), dtype=np.float32)
    rows = np.arange(len(codes))
    for i, j, k, weight in _TRIPLES:
        real = k < lengths
        np.add.at(out, (rows[real], _cell(codes, i, j, k)[real]), weight)
    return out / _NORMS[lengths][:, None]


def _cell(codes: np.ndarray, i: int, j: int, k: int) -> np.ndarray:
    return (codes[:, i].astype(np.int32) << 10) | (codes[:, j].astype(np.int32) << 5) | codes[:, k]


def likeness(codes: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inner products of all windows with one or more weight tables (triples first)."""
    order = np.argsort(-lengths, kind="stable")
    wide = np.ascontiguousarray(codes[order].T).astype(np.int32)
    having = np.searchsorted(-lengths[order], -np.arange(WINDOW), side="left")
    total = np.zeros((len(codes), *table.shape[1:]), dtype=np.float32)
    for i, j, k, weight in _TRIPLES:
        n = having[k]
        if n:
            cell = (wide[i, :n] << 10) | (wide[j, :n] << 5) | wide[k, :n]
            total[:n] += np.float32(weight) * table.take(cell, axis=0)
    out = np.empty_like(total)
    out[order] = total
    return out / _NORMS[lengths].reshape(-1, *[1] * (total.ndim - 1)).astype(np.float32)


def text_words(text: str) -> set[str]:
    """Lower-cased words between white space, and spelled-out words put together."""
    text = text.lower()
    words = set(text.split())
    words.update(m.group().replace(" ", "") for m in _SPELLED.finditer(text))
    return words


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per letter triple, the machine's offset, and the scale of probabilities."""

    table: np.ndarray
    offset: float
    slope: float
    middle: float

    def word_margins(self, words: list[str]) -> np.ndarray:
        """The signed distance of every word from the boundary; above 0 is toxic."""
        codes, lengths, word = windows(words)
        margins = np.full(len(words), -np.inf, dtype=np.float32)
        np.maximum.at(margins, word, likeness(codes, lengths, self.table))
        return margins + np.float32(self.offset)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins - self.middle), -30, 30)))


def _svm(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=np.float32)]).astype(np.float64)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        wrong = labels * (x @ beta) < 1
        xw = x[wrong] * weights[wrong][:, None]
        step = np.linalg.solve(xw.T @ x[wrong] + ridge * np.eye(x.shape[1]), xw.T @ labels[wrong])
        if np.abs(step - beta).max() < 1e-6:
            break
        beta = step
    return beta


def train(bags: Iterable[tuple[set[str], int]], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit the machine on the word sets of labelled texts (1 toxic, 0 clean).

    A toxic text only has to hold one toxic word, so its words that stand out most against
    the clean texts stand for it; after each fit the machine itself picks them anew. Of a long
    toxic word the window that scores highest counts, of a clean one all windows. Without texts
    of both kinds, no word is toxic.
    """
    bags = list(bags)
    toxic, clean = [b for b, y in bags if y == 1], [b for b, y in bags if y == 0]
    if not toxic or not clean:
        return ToxicityModel(np.zeros(1 << 15, dtype=np.float32), -1.0, 6.0, 0.0)
    hits, misses = Counter(w for b in toxic for w in b), Counter(w for b in clean for w in b)

    def stands_out(word: str) -> float:
        p, q = hits[word] / len(toxic), misses[word] / len(clean)
        pooled = (hits[word] + misses[word] + 1) / (len(toxic) + len(clean) + 1)
        return (p - q) / np.sqrt(pooled * (1 - min(pooled, 0.99)) * (1 / len(toxic) + 1 / len(clean)))

    scores = {w: stands_out(w) for w in hits}
    support = min(2, max(hits.values(), default=1))  # an insult recurs; a mislabelled text's words don't
    ranked = sorted(scores, key=lambda w: (-scores[w], w))
    common = [w for w, _ in sorted(misses.items(), key=lambda x: (-x[1], x[0]))]
    chosen = list(dict.fromkeys(ranked[:landmarks * 3 // 4] + common[:landmarks // 4]))
    codes, lengths, word = windows(chosen)
    place = np.arange(len(word)) - np.searchsorted(word, word)
    spread = np.argsort(place, kind="stable")[:landmarks * 3]  # all words' first windows, then their second, ...
    marks = triple_weights(codes[spread], lengths[spread])
    marks = marks[marks.any(axis=1)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-4 * values.max()
    nystrom = (marks.T @ (vectors[:, kept] / np.sqrt(values[kept]))).astype(np.float32)

    def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all windows, each window's word, and its share in that word."""
        codes, lengths, word = windows(words)
        return likeness(codes, lengths, nystrom), word, 1 / np.bincount(word)[word]

    negatives = common[:4000] + sorted(common[4000:], key=lambda w: hash_order(w))[:8000]
    background, _, shares = features(negatives)
    witnesses = {w for b in toxic for w in sorted(b, key=lambda w: (-scores[w], w))[:2]
                 if hits[w] >= support and hits[w] > misses[w]}
    model, beta = None, None
    for _ in range(3):
        positives = sorted(witnesses - set(negatives)) or ranked[:1]
        counts = np.array([hits[w] for w in positives], dtype=np.float64)
        signs, word, parts = features(positives)
        if beta is not None:
            order = np.lexsort((-(signs @ beta[:-1]), word))
            top = order[np.flatnonzero(np.diff(word[order], prepend=-1))]
            signs, word, parts = signs[top], word[top], np.ones(len(top))
        x = np.vstack([signs, background])
        y = np.concatenate([np.ones(len(signs)), -np.ones(len(background))])
        weights = np.concatenate([counts[word] * parts / counts.sum(), shares * 3 / len(negatives)]) * 1000
        beta = _svm(x, y, weights)
        model = ToxicityModel((nystrom @ beta[:-1].astype(np.float32)), float(beta[-1]), 6.0, 0.0)
        words = sorted(set(hits) | set(misses))
        margin = dict(zip(words, model.word_margins(words)))
        tops = [max(b, key=lambda w: (margin[w], w), default="") for b in toxic]
        worst = [max(b, key=lambda w: (margin[w], w), default="") for b in clean]
        witnesses = {w for w in tops if hits[w] >= support and hits[w] > 3 * misses[w] * len(toxic) / len(clean)}
        hard = sorted({w for w in worst if w} - set(negatives))
        if hard:
            negatives = negatives + hard
            more, _, parts = features(hard)
            background, shares = np.vstack([background, more]), np.concatenate([shares, parts])
    high = np.array([margin.get(w, -5.0) for w in tops])
    low = np.array([margin.get(w, -5.0) for w in worst])
    cuts = np.unique(np.concatenate([high, low, [0.0]]))
    errors = [(high < c).mean() + 4 * (low >= c).mean() for c in cuts]
    best = int(np.argmin(errors))
    below = cuts[best - 1] if best else cuts[best] - 1
    return ToxicityModel(model.table, model.offset, 6.0, float(cuts[best] + max(below, cuts[best] - 1)) / 2)


def hash_order(word: str) -> int:
    """A fixed shuffle of words."""
    out = 0
    for c in word:
        out = (out * 1_000_003 ^ ord(c)) & 0xFFFFFFFFFFFF
    return out * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on whole texts of at most about ``per_class`` toxic and as many clean documents.

    Labels other than 0 and 1, and labels without a document or text, teach nothing.
    """
    ship_package(documents.sparkSession)
    sample = per_class_sample(labels.where(F.col(label).isin(0, 1)).select(key, label), label, key, per_class)
    texts = documents.select(key, text).where(F.col(text).isNotNull())
    words = F.pandas_udf(lambda s: s.map(lambda t: sorted(text_words(t))), "array<string>")
    rows = texts.join(F.broadcast(sample), key).select(label, words(text).alias("words")).toPandas()
    return train((set(w), int(y)) for y, w in zip(rows[label], rows["words"]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    Null texts and texts without letters score as the cleanest possible text, 0.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    known: dict[str, float] = {}

    def learn(words: set[str]) -> None:
        """Score words not seen before; punctuation around a word changes nothing."""
        bare = {w: w.strip(punctuation) for w in words.difference(known)}
        new = list(set(bare.values()).difference(known))
        known.update(zip(new, shared.value.word_margins(new).tolist()))
        known.update((w, known[b]) for w, b in bare.items())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        tops = []
        bodies = texts.fillna("").tolist()
        for at in range(0, len(bodies), _TEXTS_AT_ONCE):
            if len(known) > _CACHE_WORDS:
                known.clear()
            words = [text_words(body) for body in bodies[at:at + _TEXTS_AT_ONCE]]
            learn(set().union(*words))
            tops += [max(map(known.__getitem__, w), default=-np.inf) for w in words]
        return pd.Series(shared.value.probability(np.array(tops, dtype=np.float64)))

    return documents.withColumn("score", score(F.col(text)))
