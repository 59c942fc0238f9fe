"""Token counts of whole texts, kept in a cache that grows with what it has not seen.

A stored count belongs to the digest of a text's content and to the digest of the
tokenizer file. Texts are looked up by both; each different text that is missing is
encoded once and its count appended, so that a later run over a grown table encodes
only what is new. Cache rows are never changed. Should two runs have added the same
text, its rows agree and are read as one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.bpe import ChunkedCodec
from aeolus.llm.codepoints import bound_batches
from aeolus.llm.packing import load_tokenizer
from aeolus.session import cut_lineage, new_workspace
from aeolus.storage import table_exists

#: Longer texts do not fit the context that most of the training uses.
TOKEN_LIMIT = 512
#: A text that makes up more than this share of all rows is joined by broadcast.
COMMON_SHARE = 0.001
CACHE_SCHEMA = "digest binary, n_tokens long"


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Whether a definition is byte-level BPE without extra steps and with ids in merge order."""
    model, split = definition["model"], definition["pre_tokenizer"] or {}
    if model["type"] != "BPE" or definition["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
        return False
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    return split.get("use_regex", True) and merged == sorted(merged)


@lru_cache(maxsize=1)
def token_counter(tokenizer_file: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """Counts tokens as the library of the file's kind does, without begin or end tokens.

    Special strings inside texts count as that library's default has it. Plain
    byte-level BPE runs in ``tiktoken``, which gives the same tokens sooner.
    """
    if tokenizer_file.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = load_tokenizer(content.decode())
    if _is_plain_byte_bpe(json.loads(content)):
        encoding = ChunkedCodec(tokenizer).encoding
        return lambda texts: [len(encoding.encode_to_numpy(t, allowed_special="all")) for t in texts]
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``(digest, n_tokens)`` of every text that the cache holds for one tokenizer version."""
    path = f"{cache}/tokenizer={version}"
    if not table_exists(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache: str,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``(key, n_bytes, n_tokens)`` for every row of ``docs``, updating the cache at ``cache``.

    Null texts count as empty. Rows that repeat a key or are equal in all columns each
    give a row. ``normalise`` maps texts to a common form before they are looked up and
    encoded; it must be one that the tokenizer does not tell apart, such as lower case
    for a vocabulary without capitals. ``n_bytes`` is that of the text as stored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(tokenizer_file, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    version = hashlib.sha256(definition.value).hexdigest()
    whole = F.coalesce(F.col(text), F.lit(""))
    content = normalise(whole) if normalise else whole
    digest = F.unhex(F.sha2(content, 256)).alias("digest")

    @F.pandas_udf("long")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(tokenizer_file, definition.value)(texts.tolist()), dtype="int64")

    rows = cut_lineage(docs.select(F.col(key).alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"), digest))
    missing = rows.select("digest").distinct().join(stored_counts(spark, cache, version), "digest", "left_anti")
    texts = docs.select(digest, content.alias("content")).dropDuplicates(["digest"])
    new = texts.join(missing, "digest", "left_semi")
    new.select("digest", encoded("content").alias("n_tokens")).write.mode("append").parquet(f"{cache}/tokenizer={version}")

    counts = stored_counts(spark, cache, version)
    seen = rows.groupBy("digest").agg(F.count("*").alias("seen")).where(F.col("seen") > COMMON_SHARE * rows.count())
    # Fewer than one in COMMON_SHARE texts can be that common.
    common = F.broadcast(cut_lineage(seen.join(counts, "digest").select("digest", "n_tokens")))
    found = rows.join(common, "digest").unionByName(rows.join(common, "digest", "left_anti").join(counts, "digest"))
    return found.select(F.col("key").alias(key), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every document with the byte-level vocabulary in ``TOKENIZER_DIR``.

    The cache is a new one, so that every different text is encoded. Pass a lasting
    folder to ``count_tokens`` to reuse counts from run to run.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_workspace(spark, "token_counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
