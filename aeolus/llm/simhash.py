"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most two bits share at least six of their eight
bytes, position by position. The inverted index therefore files every distinct
fingerprint under each choice of six positional bytes: two fingerprints meet in a
posting list exactly when their tally of shared positional bytes reaches that
minimum, so pairs below it are never formed. A list can hold no more than the
65,536 values of the two free bytes, however many documents there are, and gives
back a spanning forest of its verified links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.codepoints import bound_batches
from aeolus.llm.components import connected_components
from aeolus.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text over hashed word shingles, repeats included.

    Only A-Z is lower-cased, and words are split at ASCII white space. A text with
    fewer words than a shingle counts as one shingle; without any word (or null) the
    fingerprint is 0. A bit is set if over half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k : k + (1 << 16)], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def _forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest over all links within ``max_bits`` bits."""
    left = values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_bits
            yield from ((int(one), int(x)) for x in left[near])
            reached.extend(left[near])
            left = left[~near]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one column of distinct 64-bit integers. Every linked pair is
    connected through the returned links, though not always directly.
    """
    name = fingerprints.columns[0]
    shared = 8 - max_bits
    masks = [sum(0xFF << (8 * p) for p in chosen) for chosen in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = (
        fingerprints.select(F.col(name).alias("fp"), F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "bytes"))
        .groupBy("positions", "bytes")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [edge for fps in batch["fps"] for edge in _forest(np.sort(np.asarray(fps, dtype=np.int64)), max_bits)]
            yield pd.DataFrame(np.array(found, dtype=np.int64).reshape(-1, 2), columns=["src", "dst"])

    return lists.mapInPandas(links, "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, fingerprint, component_id)`` for each row.

    ``component_id`` is the smallest key reachable through links. Documents with the
    same fingerprint are grouped first and enter the index once, so a large group of
    copies costs one entry. Null and empty texts share fingerprint 0. Rows that
    repeat a key are kept.
    """
    bound_batches(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(key).alias("key"), simhash(F.col(text), shingle_words).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("key").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(lookup, "fp").select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
