"""Removal of repeated word sequences by relative Lempel-Ziv parsing.

A document can share a long enough word sequence only with texts that have one of
its anchors (see ``repeats``). The different texts around an anchor form a reference
block, indexed by windows of the least length that counts. Each text is parsed
greedily into factors, longest copies of a source in the block. A factor settles all
windows inside it; the next window, across the factor's end, is looked up anew.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.repeats import SIGNS, Rolling, mix, outside, spans, with_repeats

MIN_WORDS = 35
_GRAM = 12
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; words are parted by ASCII white space."""
    word = np.concatenate([[False], ~_SPACE[np.frombuffer(data, np.uint8)], [False]]).astype(np.int8)
    change = np.diff(word)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_units(text: str) -> np.ndarray:
    """A 64-bit hash of each word."""
    data = text.encode("utf-8", "surrogatepass")
    starts, ends = word_edges(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) - np.repeat(first, lengths)
    signs = SIGNS[np.frombuffer(data, np.uint8)[np.repeat(starts, lengths) + inside]]
    powers = np.cumprod(np.append(np.uint64(1), np.full(lengths.max() - 1, _BASE)))
    return mix(np.add.reduceat(signs * powers[inside], first))


def parse_block(group: pd.DataFrame, size: int) -> pd.DataFrame:
    """Factors of at least ``size`` words of every text that occurs once in ``group``."""
    texts = [np.frombuffer(c, np.uint64) for c in group["content"]]
    leads, counts = group["lead"].tolist(), group["count"].tolist()
    anchors = group["anchor"].to_numpy().view(np.uint64)
    index: dict[int, list[int]] = {}
    windows = []
    for row, (text, lead, count) in enumerate(zip(texts, leads, counts, strict=True)):
        at = np.arange(count)
        keys = mix(Rolling(text).of(at, at + size) + mix(anchors[row] + (lead - at).astype(np.uint64))).tolist()
        windows.append(keys)
        for key in keys:
            sources = index.setdefault(key, [])
            if len(sources) < 2:
                sources.append(row)
    found = []
    for row in np.flatnonzero(group["copies"] == 1).tolist():
        at = 0
        while at < counts[row]:
            source = next((s for s in index[windows[row][at]] if s != row), None)
            if source is None:
                at += 1
                continue
            mine, other = texts[row][at:], texts[source][at + leads[source] - leads[row] :]
            n = min(len(mine), len(other))
            differ = np.flatnonzero(mine[:n] != other[:n])
            length = int(differ[0]) if len(differ) else n
            found.append((row, at, at + length))
            at += length - size + 1
    rows, start, end = np.array(found, dtype=np.int64).reshape(-1, 3).T
    place = group.iloc[rows]
    shift = place["start"].to_numpy()
    return pd.DataFrame({"doc": place["doc"].to_numpy(), "mark": place["mark"].to_numpy(), "start": start + shift, "end": end + shift})


def repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = MIN_WORDS, name: str = "repeats") -> DataFrame:
    """Add a column with the words of each text that a repeated sequence of ``size`` words covers.

    A sequence is repeated if it starts at another place as well, in the same text or
    another. Null texts and those with fewer words have no repeats; rows that repeat
    are documents of their own. ``remaining_words`` applies the column.
    """

    def compare(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy("task").applyInPandas(lambda group: parse_block(group, size), "doc long, mark int, start int, end int")

    return with_repeats(docs, key, text, word_units, size, min(_GRAM, size), compare, name)


def remaining_words(text: str | None, repeats: np.ndarray | None) -> tuple[int, int, str]:
    """How many words a text has and loses, and the words left, joined by single spaces."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    kept = [w for a, b in outside(spans(repeats), len(words)) for w in words[a:b]]
    return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and digest of every document after removal of repeated sequences."""

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [(n, removed, hashlib.sha256(kept.encode("utf-8", "surrogatepass")).hexdigest()) for n, removed, kept in map(remaining_words, texts, found)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return repeated_words(docs).select("doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")
