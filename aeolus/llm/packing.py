"""Packing tokenised documents into sequences of a fixed capacity.

Harmonic packing sorts pieces into classes by the reciprocal share of the capacity
they take, and a sequence of class k holds exactly k pieces. Documents are cut so
that every piece has exactly capacity / k tokens with k a power of two: full
sequences then have no padding at all. The pieces that remain over in a class are
grouped by powers of two as well, into shorter sequences that need no padding either.

Workers number their own pieces; only the count of pieces for each worker and class
is exchanged, and from it each piece's sequence and offset follow.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeolus.llm.codepoints import bound_batches
from aeolus.session import cut_lineage

CAPACITY = 4096
END_OF_DOCUMENT = 2
_SLICE = 6 << 20


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer that a JSON definition describes, built once for each worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def byte_signs() -> list[str]:
    """The sign that byte-level vocabularies use for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def _encode_words(words: list[str], tokenizer: Tokenizer) -> list[list[int]]:
    """Token ids of each word. A lower-case run of letters is one piece for the model, so it skips the steps before it."""
    model, signs = tokenizer.model, byte_signs()
    letters = [w.isalpha() and w == w.lower() and (w.isascii() or is_normalized("NFC", w)) for w in words]
    rest = iter(tokenizer.encode_batch([w for w, plain in zip(words, letters, strict=True) if not plain], add_special_tokens=False))
    return [
        [t.id for t in model.tokenize(w if w.isascii() else "".join(signs[b] for b in w.encode()))] if plain else next(rest).ids
        for w, plain in zip(words, letters, strict=True)
    ]


def word_tokens(texts: list[str], tokenizer: Tokenizer) -> list[np.ndarray]:
    """Token ids of whole texts, exactly as ``tokenizer`` gives them.

    It must fold case, drop white space, and part letters from punctuation, so that a
    text is a row of words; each different word is then encoded once.
    """
    parts = [tokenizer.encode(x, add_special_tokens=False).ids for x in ("\u00c9A, b\nc", "\u00e9a", ",", "b", "c")]
    if parts[0] != sum(parts[1:], []):
        raise ValueError("the tokenizer does not encode words on their own")
    # Special tokens are spelled <|like this|>, and must be seen whole.
    special = [k for k, text in enumerate(texts) if "<|" in text]
    # U+0130 becomes a letter and a mark in lower case, and the mark joins what follows.
    line = pc.replace_substring(pc.ascii_lower(pa.array(texts, pa.large_string())), "\n", " ")
    words = pc.split_pattern(pc.replace_substring_regex(line, r"([^\P{L}\x{130}])([.,;:!?])", r"\1 \2"), " ")
    coded = words.flatten().dictionary_encode()
    encoded = _encode_words(coded.dictionary.to_pylist(), tokenizer)
    lengths = np.fromiter(map(len, encoded), dtype=np.int32, count=len(encoded))
    tokens = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=lengths.sum())
    first = np.cumsum(lengths, dtype=np.int32) - lengths
    index = coded.indices.to_numpy()
    counts = lengths[index]
    ends = np.cumsum(counts, dtype=np.int32)
    flat = tokens[np.repeat(first[index] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
    stops = np.append(np.int32(0), ends)[words.offsets.to_numpy()]
    found = [flat[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)]
    for k in special:
        found[k] = np.array(tokenizer.encode(texts[k], add_special_tokens=False).ids, dtype=np.uint32)
    return found


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Full sequences first, then one piece for each power of two in the rest."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches up to some size, so that words they share are encoded once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if len(batch) else []
        if sum(b.nbytes for b in held) >= _SLICE:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row for each piece: where it lies in its document and in its sequence.

    ``capacity`` must be a power of two. A document is its token ids followed by
    ``end_id``; null and empty texts hold only that. Rows that repeat a key are packed
    each on their own.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(definition.value)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity.bit_length(), dtype=np.int64)
        for part in _gathered(batches):
            rows = []
            for row, ids in enumerate(word_tokens(pc.fill_null(part["text"], "").to_pylist(), tokenizer)):
                ids = np.append(ids, end_id).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), capacity):
                    shares = capacity.bit_length() - length.bit_length()
                    rows.append((row, start, length, zlib.crc32(ids[start : start + length]), len(ids), shares, seen[shares]))
                    seen[shares] += 1
                    start += length
            columns = np.array(rows, dtype=np.int64).T
            names = ["start", "length", "ids_crc32", "doc_tokens", "shares", "at"]
            keys = part["key"].take(pa.array(columns[0]))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns[1:]), pa.array(np.full(len(rows), task))], names=["key", *names, "task"])

    kind = docs.schema[key].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in ("start", "length", "ids_crc32", "doc_tokens", "shares", "at", "task"))
    pieces = cut_lineage(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, f"key {kind}, {numbers}"))
    # One row for each task and class, so small enough to send everywhere.
    counts = pieces.groupBy("shares", "task").agg(F.count("*").alias("n"))
    every = Window.partitionBy("shares")
    before = F.sum("n").over(every.orderBy("task")) - F.col("n")
    counts = counts.select("shares", "task", before.alias("before"), F.sum("n").over(every).alias("total"))
    places = pieces.join(F.broadcast(counts), ["shares", "task"])
    per_sequence = F.expr("shiftleft(1L, cast(shares as int))")
    number = F.col("before") + F.col("at")
    places = places.select("*", per_sequence.alias("k"), number.alias("number")).withColumn("slot", F.col("number") % F.col("k"))
    held = F.least("k", F.col("total") - F.col("number") + F.col("slot"))
    # The highest bit in which slot and held differ names the power-of-two group within a sequence.
    group = F.length(F.bin(held.bitwiseXOR(F.col("slot")))) - 1
    classes = capacity.bit_length()
    return places.withColumn("group", group).select(
        F.col("key").alias(key),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (((F.col("number") - F.col("slot")) / F.col("k")).cast("long") * classes * classes + F.col("shares") * classes + F.col("group")).alias("sequence_id"),
        (F.expr("slot & (shiftleft(1L, group) - 1)") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document, tokenised by the word-level vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
