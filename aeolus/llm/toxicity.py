"""Toxicity scoring by non-negative positive-unlabelled learning.

Only confirmed toxic documents carry a label; everything else is unlabelled text
that may hold toxic documents too. A linear classifier over hashed words and word
beginnings is trained in numpy with the non-negative risk estimator

    prior * E_toxic[loss(f)] + max(0, E_unlabelled[loss(-f)] - prior * E_toxic[loss(-f)])

where ``prior`` is the share of toxic documents. Word beginnings let a stem be
recognised under endings that training never saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.codepoints import bound_batches, slices
from aeolus.llm.language_id import in_fold
from aeolus.session import cut_lineage

BUCKETS = 1 << 20
PREFIX_LENGTHS = (4, 5, 6)
#: Training draws at most about so many toxic and unlabelled documents.
TOXIC_ROWS = 4_000
UNLABELLED_ROWS = 8_000
#: A bucket can get a weight if so many sampled toxic documents have it, and if a
#: document that has it is toxic with this estimated probability.
LEAST_TOXIC = 3
LEAST_POSTERIOR = 0.5
REJECT_AT = 0.7


def document_features(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, bucket)`` pairs of the words and word beginnings of whole texts.

    A word is a run of code points above 0x40 (letters, and any non-ASCII sign).
    With ``wanted``, buckets whose entry is false are left out early.
    """
    found = [np.zeros(0, dtype=np.int64)]
    for piece in slices(texts, max(PREFIX_LENGTHS)):
        codes = piece.codes * (piece.codes > 0x40)
        letter = np.append(codes > 0, False)
        starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        if letter[0]:
            starts = np.insert(starts, 0, 0)
        ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        owner = np.searchsorted(piece.starts, starts, side="right") - 1
        inside = starts < piece.ends[owner]
        starts, ends, rows = starts[inside], ends[inside], piece.rows[owner[inside]]
        if not len(starts):
            continue
        place = (np.arange(len(codes), dtype=np.uint32) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]]))).astype(np.uint32))
        mixed = (codes + place * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)
        mixed = (mixed ^ (mixed >> np.uint32(13))) * (codes > 0)
        upto = np.concatenate([[0], np.cumsum(mixed, dtype=np.uint32)]).astype(np.uint32)
        for length in (*PREFIX_LENGTHS, 0):
            stop = np.minimum(starts + length, ends) if length else ends
            enough = ends - starts >= length
            key = (upto[stop] - upto[starts] + np.uint32(length)) * np.uint32(0xC2B2AE35)
            key = ((key ^ (key >> np.uint32(16))) & np.uint32(BUCKETS - 1)).astype(np.int64)
            if wanted is not None:
                enough &= wanted[key]
            found.append(np.unique(rows[enough] * BUCKETS + key[enough]))
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass(frozen=True)
class ToxicityModel:
    """Bias, and the weight of each bucket that has one."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        weight = np.zeros(BUCKETS)
        weight[self.buckets] = self.weights
        rows, buckets = document_features(texts, weight != 0)
        return _sigmoid(self.bias + np.bincount(rows, weights=weight[buckets], minlength=len(texts)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_positive_unlabelled(
    rows: np.ndarray,
    buckets: np.ndarray,
    toxic: np.ndarray,
    prior: float,
    steps: int = 300,
    rate: float = 0.1,
    sparsity: float = 1e-4,
) -> ToxicityModel:
    """Minimise the non-negative risk over documents given as ``(row, bucket)`` pairs.

    ``toxic`` marks the confirmed rows; all others are unlabelled. An L1 penalty
    (``sparsity``) removes buckets that do not help.
    """
    kept, columns = np.unique(buckets, return_inverse=True)
    share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    weight, bias = np.zeros(len(kept)), float(np.log(prior / (1 - prior)))
    slope, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(rows, weights=weight[columns], minlength=len(toxic))
        chance = _sigmoid(score)
        as_negative = np.logaddexp(0, score)
        negative_risk = share[~toxic] @ as_negative[~toxic] - share[toxic] @ as_negative[toxic]
        pull = np.where(toxic, share * (chance - 1), 0.0)
        if negative_risk > 0:
            pull += np.where(toxic, -share * chance, share * chance)
        gradient = np.append(np.bincount(columns, weights=pull[rows], minlength=len(kept)), pull.sum())
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        move = scale * slope / (1 - 0.9**step)
        weight = weight - move[:-1]
        weight = np.sign(weight) * np.maximum(np.abs(weight) - scale[:-1] * sparsity, 0)
        bias -= move[-1]
    used = np.flatnonzero(weight)
    return ToxicityModel(bias, kept[used], weight[used])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Train from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Confirmed toxic documents are those labelled 1. The share of 1 among all labels
    gives the prior; documents labelled 0 count as unlabelled. Larger inputs are
    sampled by a hash of doc_id down to about the given numbers of rows. Null ids,
    texts and labels are ignored; without any toxic example every score is 0.
    """
    bound_batches(docs.sparkSession)
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    known, prior = labels.agg(F.count("*"), F.avg("toxic")).first()
    if not known or not prior:
        return ToxicityModel(-50.0, np.zeros(0, dtype=np.int64), np.zeros(0))
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    share = min(1.0, unlabelled_rows / max(texts.count(), 1))
    order = F.xxhash64("doc_id")
    confirmed = labels.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(toxic_rows)
    drawn = texts.join(F.broadcast(confirmed.withColumn("confirmed", F.lit(True))), "doc_id", "left").select(
        F.coalesce("confirmed", F.lit(False)).alias("toxic"), "text", (F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000)).alias("drawn")
    ).where("toxic or drawn")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, buckets = document_features(list(batch["text"]))
            ends = np.searchsorted(rows, np.arange(len(batch) + 1))
            lists = [buckets[a:b].astype(np.int32) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pd.DataFrame({"toxic": batch["toxic"], "drawn": batch["drawn"], "buckets": pd.Series(lists, index=batch.index, dtype=object)})

    sample = drawn.mapInPandas(features, "toxic boolean, drawn boolean, buckets array<int>").withColumn("row", F.monotonically_increasing_id())
    sample = cut_lineage(sample)
    documents = sample.select("row", "toxic", "drawn").toPandas()
    positives, unlabelled = int(documents["toxic"].sum()), int(documents["drawn"].sum())
    if not positives:
        return ToxicityModel(-50.0, np.zeros(0, dtype=np.int64), np.zeros(0))
    # By Bayes' rule, how likely a document with this bucket is toxic.
    pairs = sample.select("row", F.explode("buckets").alias("bucket"), "toxic", "drawn")
    posterior = prior * (F.count_if("toxic") / positives) / ((F.count_if("drawn") + 1) / max(unlabelled, 1))
    telling = pairs.groupBy("bucket").agg(F.count_if("toxic").alias("n"), posterior.alias("posterior")).where((F.col("n") >= LEAST_TOXIC) & (F.col("posterior") >= LEAST_POSTERIOR))
    held = pairs.join(F.broadcast(telling.select("bucket")), "bucket").select("row", "bucket").toPandas()
    # A toxic document that the unlabelled draw also hit stands on both sides.
    sides = [documents["row"][documents[side]].reset_index(drop=True) for side in ("toxic", "drawn")]
    both = [held.merge(side.rename_axis("at").reset_index(), on="row") for side in sides]
    rows = np.concatenate([both[0]["at"], both[1]["at"] + positives]).astype(np.int64)
    toxic = np.arange(positives + unlabelled) < positives
    return fit_positive_unlabelled(rows, np.concatenate([b["bucket"] for b in both]).astype(np.int64), toxic, min(float(prior), 0.99))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that each text is toxic; null and empty texts get the score of a text without words."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(list(texts)))

    return score(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = train_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))
