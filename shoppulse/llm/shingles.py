"""Word n-gram hashing of whole texts, vectorised over a batch of documents.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Hashes are 64-bit and depend only on the
words, so every task, run and machine gives the same value for the same n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE_TABLE = bytes(b in b" \t\n\v\f\r" for b in range(256))
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: Powers of the base and of its inverse that cover most slices; longer ones make their own.
_KEPT_POWERS = {base: _powers(base, 2 * SLICE_BYTES) for base in (_BASE, _INVERSE)}


def _first_powers(base: np.uint64, n: int) -> np.ndarray:
    kept = _KEPT_POWERS[base]
    return kept[:n] if n <= len(kept) else _powers(base, n)


def word_hashes(texts: list[bytes], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order; without ``fold_case``, A-Z differ from a-z.

    Returns the hashes, the index of each word's text, and each word's first and last
    byte (exclusive) in the texts joined by one space.
    """
    joined = b" ".join([*texts, b""])
    data = np.frombuffer(joined, dtype=np.uint8)
    space = np.frombuffer(joined.translate(_SPACE_TABLE), dtype=bool)
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, none
    # A word's polynomial is a difference of running sums, moved back to the word's own start.
    sums = (_BYTE_VALUES if fold_case else _EXACT_VALUES)[data]
    sums *= _first_powers(_BASE, len(data))
    before = sums[starts]
    np.cumsum(sums, out=sums)
    terms = (sums[ends - 1] - sums[starts] + before) * _first_powers(_INVERSE, len(data))[starts]
    hashes = mix(terms + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(text_ends, starts, side="right"), starts, ends


def ngram_hashes(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of consecutive words that belong to one text.

    Returns the hashes and the index of each n-gram's first word.
    """
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * _BASE + words[k:k + count]
    whole = np.flatnonzero(owner[:count] == owner[n - 1:])
    return mix(total[whole]), whole


def slices(rows: Iterable[tuple[object, str | None]],
           limit: int = SLICE_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Group (id, text) rows into slices of about ``limit`` bytes; null texts are empty."""
    ids, texts, size = [], [], 0
    for key, text in rows:
        raw = (text or "").encode("utf-8", "surrogatepass")
        ids.append(key)
        texts.append(raw)
        size += len(raw)
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than numpy's own."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of every text.

    A text with fewer than n words has one n-gram, its whole word sequence; a text
    without words has none.
    """
    words, owner, _, _ = word_hashes(texts)
    grams, first = ngram_hashes(words, owner, n)
    counts = np.bincount(owner, minlength=len(texts))
    gram_ends = np.cumsum(np.maximum(counts - n + 1, 0))
    word_ends = np.cumsum(counts)
    out = []
    for k, count in enumerate(counts):
        if count >= n:
            out.append(_distinct(grams[gram_ends[k] - (count - n + 1):gram_ends[k]]))
        elif count:
            whole = np.uint64(count)
            for w in words[word_ends[k] - count:word_ends[k]]:
                whole = mix(np.array([whole ^ w], dtype=np.uint64))[0]
            out.append(np.array([whole], dtype=np.uint64))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
