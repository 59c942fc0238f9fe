"""Prepare a document table for training: filter, remove duplicates and repeats, pack.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame that is written and
read again before the next stage. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.language_id import in_fold, language_fit, least_fit, train_language_model
from aeolus.llm.packing import pack_documents
from aeolus.llm.simhash import near_duplicate_groups
from aeolus.llm.suffix_dedup import remaining_text, repeated_bytes
from aeolus.llm.toxicity import REJECT_AT, toxicity_score, train_toxicity_model
from aeolus.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that a model trained on two thirds of the labels calls toxic."""
    trained = ~in_fold(F.col("doc_id"), 3, 1)
    model = train_toxicity_model(docs.where(trained), spark.read.parquet(f"{root}/labels.parquet").where(trained))
    return docs.where(toxicity_score(spark, model, F.col("text")) < REJECT_AT)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents without letters, and those that fit none of the languages in ``lang``.

    Null and empty texts go. If no row has both a text and a language, all go.
    """
    model = train_language_model(docs)
    return docs.where(language_fit(spark, model, F.col("text")) >= F.lit(least_fit(docs, model)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    An id can be missing or stand for several texts, so a row is known by its id and a
    hash of its text. Rows without an id come last; of rows equal in both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    known = docs.withColumn("_row", row)
    kept = near_duplicate_groups(known, "_row").where("_row = component_id").select("_row")
    return known.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings out of texts that occur elsewhere as well; every document stays."""
    found = repeated_bytes(docs, name="_repeats")
    texts = {"text": remaining_text(F.col("text"), F.col("_repeats"))}
    cut = found.withColumns(texts).drop("_repeats")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents stored below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
