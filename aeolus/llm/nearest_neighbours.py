"""Approximate nearest neighbours by inner product, from one-bit codes.

Every vector is turned by one random rotation and stored as the signs of its
components, with its length and the inner product between vector and code. These
give an unbiased estimate of the inner product with a query and a bound on its
error; only vectors whose upper bound reaches the best exact scores so far are
reranked on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.vectors import stack, usable

NEIGHBOURS = 20
#: Width of the error bound, in standard deviations of the estimate.
DEVIATIONS = 2.5
QUERY_BLOCK = 1024
VECTOR_BLOCK = 16_384


def _rotation(width: int, seed: int) -> np.ndarray:
    """A random rotation of ``width`` dimensions into the next multiple of eight."""
    full = -(-width // 8) * 8
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((full, full)))
    return turn[:width]


def one_bit_codes(vectors: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``code`` (packed signs), ``size`` (length) and ``fit`` (unit vector times its code) to ``(id, vector)``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, group in batch.groupby(batch["vector"].map(len)):
                matrix = stack(group["vector"])
                size = np.linalg.norm(matrix, axis=1)
                turned = (matrix / size[:, None]) @ _rotation(width, seed)
                codes = np.packbits(turned > 0, axis=1)
                fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
                yield group.assign(code=[c.tobytes() for c in codes], size=size, fit=fit)

    return vectors.select("id", "vector").mapInPandas(encode, f"{vectors.select('id', 'vector').schema.simpleString()[7:-1].replace(':', ' ')}, code binary, size double, fit double")


def _search(queries: pd.DataFrame, block: pd.DataFrame, neighbours: int, deviations: float, seed: int) -> Iterator[pd.DataFrame]:
    """The best ``neighbours`` of each query within one block of coded vectors."""
    for width, same in block.groupby(block["vector"].map(len)):
        asked = queries[queries["vector"].map(len) == width]
        if asked.empty:
            continue
        matrix, wanted = stack(same["vector"]), stack(asked["vector"])
        ids, size, fit = (same[c].to_numpy() for c in ("id", "size", "fit"))
        turned = wanted @ _rotation(width, seed)
        full = turned.shape[1]
        signs = np.unpackbits(np.frombuffer(b"".join(same["code"]), np.uint8).reshape(len(same), -1), axis=1).astype(np.float32) * 2 - 1
        scale = size / (fit * np.sqrt(full))
        spread = size * np.sqrt(np.maximum(1 - fit * fit, 0)) / fit * deviations / np.sqrt(max(full - 1, 1))
        estimates = (turned.astype(np.float32) @ signs.T) * scale
        for own, query, length, estimate in zip(asked["id"], wanted, np.linalg.norm(wanted, axis=1), estimates, strict=True):
            others = ids != own
            first = min(4 * neighbours, len(ids))
            tried = np.argpartition(-estimate, first - 1)[:first]
            tried = tried[others[tried]]
            exact = np.sort((matrix[tried] * query).sum(axis=1))
            floor = exact[-neighbours] if len(exact) >= neighbours else -np.inf
            picked = np.flatnonzero((estimate + spread * length >= floor) & others)
            picked = np.union1d(picked, tried)
            score = (matrix[picked] * query).sum(axis=1)
            best = np.lexsort((ids[picked], -score))[:neighbours]
            yield pd.DataFrame({"query_id": own, "vec_id": ids[picked[best]], "score": score[best]})


def nearest_neighbours(table: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", neighbours: int = NEIGHBOURS, deviations: float = DEVIATIONS, seed: int = 11) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows of each row that ``is_query`` marks.

    Nearness is the inner product in double precision, ties go to the smaller key, and
    a query is not its own neighbour. Vectors that are null, zero or hold null or
    non-finite components take no part; vectors of another length are no candidates.
    Blocks of queries meet blocks of vectors, each pair of blocks in a task of its own.
    """
    rows = table.where(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asked"))
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    vector_blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return frame.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own)).select("*", every)

    queries = dealt(rows.where("asked").select("id", "vector"), "q", query_blocks, "v", vector_blocks)
    coded = dealt(one_bit_codes(rows, seed), "v", vector_blocks, "q", query_blocks)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(_search(left, right, neighbours, deviations, seed)) if len(left) and len(right) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = queries.groupBy("q", "v").cogroup(coded.groupBy("q", "v")).applyInPandas(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth stored one."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
