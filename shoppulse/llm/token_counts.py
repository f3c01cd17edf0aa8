"""Token counts of whole texts under a byte-level BPE tokenizer.

A text is cut into pre-tokens where it lies. The lengths of frequent pre-tokens come from a
small table sent to every task; the tokenizer encodes the rest, and each worker remembers
what it has encoded. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoppulse.session import ship_package

#: Entries of the table of frequent pre-tokens.
FREQUENT = 50_000
#: Documents read to find frequent pre-tokens. The table only saves work; it changes no count.
SAMPLE_DOCUMENTS = 2_000

#: How byte-level BPE splits usual text into pre-tokens: a contraction, letters, digits or other
#: signs with at most one space before them, or white space.
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Any character besides those that all regex engines and Unicode versions class alike. A text
#: with one goes to the tokenizer whole, so its own rules decide.
_UNUSUAL = re.compile("[^\t-\r\x20-\x7E\xA1-\xB1\xB4-\xB8\xBA\xBB\xBF-\u024F\u0391-\u03A1\u03A3-\u03C9"
                      "\u0410-\u044F\u2010-\u2027]")
_CACHE_ENTRIES = 300_000


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the tokenizer's vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for U+0100 onwards in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PreTokenCounter:
    """Counts tokens with a table of known pre-token lengths, a cache and the tokenizer."""

    def __init__(self, definition: str, frequent: dict[str, int]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.frequent = frequent
        self.known = dict(frequent)
        signs = dict(zip(range(256), _byte_signs()))
        self.lengths = lambda pieces: [
            len(self.tokenizer.model.tokenize(p.encode("utf-8").decode("latin-1").translate(signs))) for p in pieces]

    def count(self, text: str) -> int:
        if _UNUSUAL.search(text) or self.special and self.special.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pieces = PRE_TOKEN.findall(text)
        try:
            return sum(map(self.known.__getitem__, pieces))
        except KeyError:
            new = list(set(pieces).difference(self.known))
        if len(self.known) > _CACHE_ENTRIES:
            self.known = dict(self.frequent)
            new = list(set(pieces).difference(self.known))
        self.known.update(zip(new, self.lengths(new)))
        return sum(map(self.known.__getitem__, pieces))


def frequent_pre_tokens(documents: DataFrame, text: str = "text", key: str = "doc_id",
                        sample: int = SAMPLE_DOCUMENTS, size: int = FREQUENT) -> list[str]:
    """The pre-tokens seen most often in about ``sample`` documents, at most ``size``."""
    share = sample / max(documents.count(), 1)
    chosen = documents.where(F.pmod(F.xxhash64(F.col(key), F.lit("tokens")), F.lit(1_000_000)) < 1_000_000 * share)
    counts: Counter[str] = Counter()
    for row in chosen.where(F.col(text).isNotNull()).select(text).toLocalIterator():
        counts.update(PRE_TOKEN.findall(row[0]))
    return [piece for piece, n in counts.most_common(size) if n > 1]


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
                 limit: int = 512) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Counts equal the tokenizer's own for the whole text, without begin, end, truncation or
    padding; a special token's string inside a text is that one token. Null texts count 0. The tokenizer's
    JSON file is read here and sent to the tasks.
    """
    ship_package(documents.sparkSession)
    definition = Path(tokenizer_path).read_text("utf-8")
    pieces = frequent_pre_tokens(documents, text, key)
    lengths = PreTokenCounter(definition, {}).lengths(pieces) if pieces else []
    shared = documents.sparkSession.sparkContext.broadcast((definition, dict(zip(pieces, lengths))))
    counters: list[PreTokenCounter] = []

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        if not counters:
            counters.append(PreTokenCounter(*shared.value))
        return texts.fillna("").map(counters[0].count).astype("int64")

    return (documents.withColumn("n_bytes", F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long"))
            .withColumn("n_tokens", tokens(F.col(text)))
            .withColumn("over_limit", F.col("n_tokens") > limit))
