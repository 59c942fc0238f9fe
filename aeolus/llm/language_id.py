"""Language identification with multinomial naive Bayes.

Character n-grams are hashed into a fixed number of buckets. Training counts
bucket occurrences for each language on the executors; the matrix of log
probabilities (buckets x languages) is broadcast, and numpy scores whole texts in
slices by looking up the n-grams that occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.codepoints import Slice, bound_batches, slices, sums_by_piece

UNDETERMINED = "und"
GRAM_LENGTHS = (1, 2, 3)
BUCKETS = 1 << 16
#: At most about so many labelled documents are counted for training.
TRAINING_ROWS = 40_000


def _gram_buckets(piece: Slice, length: int, buckets: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each code point."""
    n = int(piece.ends[-1])
    mixed = np.full(n, length, dtype=np.uint32)
    for k in range(length):
        mixed = (mixed + piece.codes[k : n + k]) * np.uint32(2_654_435_761)
        mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(buckets - 1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, language]`` and the log prior of each language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray

    def posteriors(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each language for each text."""
        total = np.tile(self.log_prior, (len(texts), 1))
        for piece in slices(texts, max(GRAM_LENGTHS) - 1):
            gathered = sum(self.log_prob[_gram_buckets(piece, n, len(self.log_prob))] for n in GRAM_LENGTHS)
            np.add.at(total, piece.rows, sums_by_piece(gathered, piece))
        total -= total.max(axis=1, keepdims=True)
        odds = np.exp(total)
        return odds / odds.sum(axis=1, keepdims=True)


    def fits(self, texts: list[str | None]) -> np.ndarray:
        """Mean log probability of the n-grams that start at a letter, under the language where it is highest.

        Unlike a posterior it depends neither on a text's length nor on how the languages
        compare. NaN for texts without a letter.
        """
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        for piece in slices(texts, max(GRAM_LENGTHS) - 1):
            codes = piece.codes[: piece.ends[-1]]
            # Digits and ASCII signs belong to no language.
            letter = (((codes >= ord("a")) & (codes <= ord("z"))) | (codes >= 0xAA))[:, None]
            gathered = sum(self.log_prob[_gram_buckets(piece, n, len(self.log_prob))] for n in GRAM_LENGTHS)
            np.add.at(total, piece.rows, sums_by_piece(gathered * letter, piece))
            np.add.at(letters, piece.rows, sums_by_piece(letter, piece))
        return np.divide(total, letters, out=np.full_like(total, np.nan), where=letters > 0).max(axis=1)


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    buckets: int = BUCKETS,
    training_rows: int = TRAINING_ROWS,
) -> LanguageModel | None:
    """Count hashed n-grams for each language; None if no row has text and a language.

    Rows with a null text or language are ignored. If there are more than
    ``training_rows`` usable rows, a share of about that many is drawn by a hash of
    the text, so the choice does not depend on partitioning.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    share = min(1.0, training_rows / max(rows.count(), 1))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                counts = grams.setdefault(lang, np.zeros(buckets, dtype=np.int64))
                documents[lang] = documents.get(lang, 0) + len(group)
                for piece in slices(group["text"], max(GRAM_LENGTHS) - 1):
                    inside = np.zeros(int(piece.ends[-1]) + 1, dtype=np.int8)
                    inside[piece.starts] += 1
                    inside[piece.ends] -= 1
                    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
                    for n in GRAM_LENGTHS:
                        counts += np.bincount(_gram_buckets(piece, n, buckets)[inside], minlength=buckets)
        for lang, counts in grams.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(counts[used], documents[lang])})

    counted = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return None
    languages = tuple(sorted(counted["lang"].unique()))
    column = counted["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    prior, grams = np.zeros(len(languages)), np.ones((buckets, len(languages)))
    whole = (counted["bucket"] < 0).to_numpy()
    prior[column[whole]] = counted["n"][whole]
    grams[counted["bucket"][~whole], column[~whole]] += counted["n"][~whole]
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(grams / grams.sum(axis=0)).astype(np.float32))


def predict_language(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """A struct column ``(lang string, score double)`` for each text.

    ``score`` is the posterior probability of ``lang``. Texts that are null or hold
    no letter get ``und`` with score 0, and so do all texts if there is no model.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        out = pd.DataFrame({"lang": UNDETERMINED, "score": np.zeros(len(texts))})
        lettered = np.flatnonzero([t is not None and any(map(str.isalpha, t)) for t in texts])
        if known is not None and len(lettered):
            odds = known.posteriors([texts.iloc[i] for i in lettered])
            best = odds.argmax(axis=1)
            out.loc[lettered, "lang"] = np.array(known.languages, dtype=object)[best]
            out.loc[lettered, "score"] = odds[np.arange(len(best)), best]
        return out

    return predict(text)


def language_fit(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """How well each text fits its best language (``LanguageModel.fits``).

    Null for texts that are null or hold no letter, and for all if there is no model.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def fit(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.fits(list(texts)) if shared.value else np.full(len(texts), np.nan))

    return F.nanvl(fit(text), F.lit(None))


def least_fit(docs: DataFrame, model: LanguageModel | None, text: str = "text", language: str = "lang") -> float | None:
    """The fit below which a text is in no learned language, from all rows with a language.

    It lies four times as far below their median as the fit that 95 % of them exceed, so
    that a few rows in no language at all do not move it. None if no row has a fit.
    """
    labelled = docs.where(F.col(language).isNotNull()).select(language_fit(docs.sparkSession, model, F.col(text)).alias("fit"))
    found = labelled.agg(F.percentile_approx("fit", [0.05, 0.5], 10_000).alias("q")).first().q
    return None if found is None else found[1] - 4 * (found[1] - found[0])


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's decimal text leaves ``fold`` modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(spark, model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )
