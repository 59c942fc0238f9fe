"""Byte-level BPE encoding and decoding with reuse of shared text.

A rolling hash over the bytes cuts texts where their content says so, so the same
passage gives the same chunks in every document. Each different chunk that a task
meets is encoded once. A chunk's tokens hold only between its first and last word
boundary, so the text around every joint of two chunks is encoded again, from the
last boundary before it to the next one after it; there the tokens of both sides
agree with those of the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeolus.llm.codepoints import bound_batches
from aeolus.llm.packing import byte_signs, load_tokenizer

#: Chunks are about 2 to this power bytes long.
CHUNK_BITS = 11
_HASHED = 8
_CACHE_CHARS = 16 << 20
# How byte-level BPE parts text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte-level splitting never joins a character to white space that follows it.
_BOUNDARY = re.compile(r"(?<=\S)\s")


def chunks(text: str, bits: int = CHUNK_BITS) -> list[str]:
    """Cut a text after every eight bytes whose hash ends in ``bits`` zeros."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) <= _HASHED:
        return [text] if text else []
    window = np.ndarray(len(data) - _HASHED, "<u8", data, strides=(1,))
    ends = np.flatnonzero((window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits) == 0) + _HASHED
    raw = np.frombuffer(data, np.uint8)
    ends = ends[raw[ends] & 0xC0 != 0x80]
    # Runs of one repeated byte would be cut at every byte: keep the first of near cuts.
    ends = ends[np.diff(ends, prepend=-_HASHED) >= _HASHED]
    edges = [0, *ends.tolist(), len(data)]
    return [data[a:b].decode("utf-8", "surrogatepass") for a, b in zip(edges[:-1], edges[1:], strict=True)]


class ChunkedCodec:
    """Encodes and decodes exactly as a byte-level BPE tokenizer does.

    Its ids must follow the order of its merges; ``tiktoken`` then gives the same
    tokens in a fifth of the time.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        to_byte = {c: b for b, c in enumerate(byte_signs())}
        size = max(tokenizer.get_vocab().values()) + 1
        tokens = [tokenizer.id_to_token(i) or "" for i in range(size)]
        self.bytes = np.empty(size, dtype=object)
        self.bytes[:] = [bytes(map(to_byte.__getitem__, t)) if all(c in to_byte for c in t) else t.encode() for t in tokens]
        self.lengths = np.array([len(b) for b in self.bytes], dtype=np.int64)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = {b: i for i, b in enumerate(self.bytes) if tokens[i] and tokens[i] not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.cache: dict[str, np.ndarray] = {}
        self.edges: dict[str, tuple] = {}
        self.held = 0

    def _learn(self, texts: set[str]) -> None:
        """Encode texts that the cache lacks."""
        new = [t for t in texts if t not in self.cache]
        for text in new:
            self.cache[text] = self.encoding.encode_to_numpy(text, allowed_special="all").view(np.int32)
        self.held += sum(map(len, new))

    def _inner(self, chunk: str) -> tuple[str, np.ndarray, str] | None:
        """A chunk as text before its first boundary, tokens, and text from its last one on."""
        if chunk not in self.edges:
            first = _BOUNDARY.search(chunk)
            if first is None:
                self.edges[chunk] = None
            else:
                last = max(chunk.rfind(s) for s in (" ", "\n"))
                while last > first.start() and not _BOUNDARY.match(chunk, last):
                    last -= 1
                last = max(last, first.start())
                ids = self.cache[chunk]
                ends = np.append(0, np.cumsum(self.lengths[ids]))
                before, after = len(chunk[: first.start()].encode("utf-8", "surrogatepass")), len(chunk[:last].encode("utf-8", "surrogatepass"))
                a, b = np.searchsorted(ends, [before, after])
                if ends[a] != before or ends[b] != after:
                    raise ValueError("the tokenizer joins text across a word boundary")
                self.edges[chunk] = chunk[: first.start()], ids[a:b], chunk[last:]
        return self.edges[chunk]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text; null counts as empty."""
        if self.held > _CACHE_CHARS:
            self.cache, self.edges, self.held = {}, {}, 0
        split = [chunks(t or "") for t in texts]
        self._learn({c for parts in split for c in parts})
        plans = []
        for parts in split:
            plan: list = []
            open_text = ""
            for chunk in parts:
                inner = self._inner(chunk)
                if inner is None:
                    open_text += chunk
                else:
                    plan += [open_text + inner[0], inner[1]]
                    open_text = inner[2]
            plan.append(open_text)
            plans.append(plan)
        self._learn({p for plan in plans for p in plan if isinstance(p, str)})
        return [np.concatenate([self.cache[p] if isinstance(p, str) else p for p in plan]) for plan in plans]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(self.bytes[ids].tolist()).decode("utf-8", "replace")


_CODECS: dict[str, ChunkedCodec] = {}


def _codec(definition: str) -> ChunkedCodec:
    if definition not in _CODECS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _CODECS[definition] = ChunkedCodec(load_tokenizer(definition))
    return _CODECS[definition]


def _definition(spark: SparkSession, tokenizer_file: str):
    bound_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_text(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """Token ids of each whole text as an array; null and empty texts have none."""
    definition = _definition(spark, tokenizer_file)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        codec = _codec(definition.value)
        return pd.Series([ids for k in range(0, len(texts), 256) for ids in codec.encode(list(texts[k : k + 256]))], dtype=object)

    return encode(text)


def decode_ids(spark: SparkSession, tokenizer_file: str, ids: Column) -> Column:
    """The text of each array of token ids; null for null."""
    definition = _definition(spark, tokenizer_file)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        codec = _codec(definition.value)
        return pd.Series([None if x is None else codec.decode(np.asarray(x, dtype=np.int64)) for x in rows], dtype=object)

    return decode(ids)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids and of what they decode to."""
    definition = _definition(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(definition.value)
        decimal = np.empty(len(codec.bytes), dtype=object)
        decimal[:] = [b"%d," % i for i in range(len(decimal))]
        rows = []
        for k in range(0, len(texts), 256):
            for ids in codec.encode(list(texts[k : k + 256])):
                listed = b"".join(decimal[ids].tolist())[:-1]
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids).encode("utf-8", "surrogatepass")).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest(F.col("text")).alias("d")).select("doc_id", "d.*")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return encoding_digests(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
