"""Near-duplicate embeddings by sorted projection passes.

In each pass a vector's key is a string of random hashes (the signs of random
projections), and all vectors are put in lexicographic order of their keys. Similar
vectors tend to share long key prefixes, so each vector is compared with a bounded
window of neighbours in that order; pairs that reach the cosine threshold are
united across passes. How far the keys around a vector differ tells how likely its
window missed a similar one. Rounds of passes go on with the vectors for which that
chance is still above a bound, until none is left or a whole round unites no further
groups. Inside the groups found, links are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.components import connected_components
from aeolus.llm.vectors import stack, usable
from aeolus.session import cut_lineage

MIN_COSINE = 0.9
#: Passes of one round; the number of rounds follows from the data.
PASSES = 24
WINDOW = 128
#: The estimated chance of missing a pair at the cosine threshold stays below this.
MAX_MISSED = 0.01
#: Vectors that one task compares at a time.
BLOCK = 4096
_HASHES = 63


def _projection_keys(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """``(id, pass, key)``: the hash string of each vector in each pass, as an integer."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            matrix = stack(batch["vector"])
            planes = np.random.default_rng(seed).standard_normal((matrix.shape[1], passes * _HASHES))
            signs = (matrix @ planes > 0).reshape(len(matrix), passes, _HASHES)
            keys = signs @ (1 << np.arange(_HASHES - 1, -1, -1, dtype=np.int64))
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), passes), "pass": np.tile(np.arange(passes, dtype=np.int32), len(matrix)), "key": keys.ravel()})

    return vectors.select("id", "vector").mapInPandas(project, "id long, pass int, key long")


def _ranked(keys: DataFrame) -> DataFrame:
    """Add ``rank``, the place of each row in the order of (pass, key, id)."""
    order = ["pass", "key", "id"]
    placed = keys.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = cut_lineage(placed).select("id", "pass", "key", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("at"))
    # One row for each partition of the sort, so small enough to send everywhere.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return placed.join(F.broadcast(parts), "part").select("id", "pass", "key", (F.col("first") + F.col("at")).alias("rank"))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``n`` nodes by links ``a - b``."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _unit(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, and their widths: only equal widths compare."""
    matrix = stack(group["vector"])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True)), group["vector"].map(len).to_numpy()


def _log_missed(keys: np.ndarray, window: int, min_cosine: float) -> np.ndarray:
    """For each of the sorted keys, the log of the chance that a similar vector lies outside its window.

    All keys that share one bit more with a key than those at the window's edges do
    lie inside. Each bit of two vectors at ``min_cosine`` agrees with the same chance.
    """
    bits = np.zeros(len(keys), dtype=np.int64)
    differ = keys[window:] ^ keys[:-window]
    for k in (1, 2, 4, 8, 16, 32):
        differ |= differ >> k
    needed = _HASHES + 1 - np.bitwise_count(differ).astype(np.int64)
    bits[window:] = needed
    bits[:-window] = np.maximum(bits[:-window], needed)
    met = np.where(bits > _HASHES, 0.0, (1 - np.arccos(min_cosine) / np.pi) ** bits)
    return np.log(np.maximum(1 - met, 1e-300))


def _window_links(vectors: DataFrame, min_cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """``(src, dst, missed)``: links that connect all similar pairs met in any window.

    Each vector also has rows whose ``missed`` add up to the log of its chance of a
    miss in all passes. Blocks of the sorted order carry the last rows of the block
    before them, so each vector has its whole window in one block.
    """
    rank = F.col("rank")
    inner = F.floor(rank / BLOCK)
    blocks = F.when(rank % BLOCK >= BLOCK - 2 * window, F.array(inner, inner + 1)).otherwise(F.array(inner))
    placed = _ranked(_projection_keys(vectors, passes, seed)).select("id", "pass", "key", "rank", F.explode(blocks).alias("block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rank", ignore_index=True)
        unit, width = _unit(group)
        left, right = [], []
        for k in range(0, len(group), window):
            near = unit[k : k + window] @ unit[k : k + 2 * window].T >= min_cosine
            a, b = np.nonzero(near)
            a, b = a + k, b + k
            apart = (b > a) & (b - a <= window) & (width[a] == width[b])
            left.append(a[apart])
            right.append(b[apart])
        root = _roots(len(group), np.concatenate(left), np.concatenate(right))
        ids = group["id"].to_numpy()
        whole = (group["rank"] + window) // BLOCK == group["block"]
        return pd.DataFrame({"src": ids, "dst": ids[root], "missed": np.where(whole, _log_missed(group["key"].to_numpy(), window, min_cosine), 0.0)})

    return placed.join(vectors, "id").groupBy("pass", "block").applyInPandas(compare, "src long, dst long, missed double")


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Deal each component over tiles of about ``BLOCK`` vectors, once for each pair ``(low, high)`` of tiles."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    dealt = members.join(sizes, "component").withColumn("tile", tile).withColumn("other", other)
    return dealt.select(*members.columns, "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))


def _uniting(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Of ``links``, those between different ``groups`` (node, component), as links of their components."""
    named = links.join(groups.toDF("src", "from"), "src", "left").join(groups.toDF("dst", "to"), "dst", "left")
    ends = named.select(F.coalesce("from", "src").alias("src"), F.coalesce("to", "dst").alias("dst"))
    return ends.where("src <> dst").distinct()


def similar_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int = PASSES, window: int = WINDOW, seed: int = 7) -> DataFrame:
    """``(node, component)`` for every vector that has a similar one: the smallest id reachable.

    ``vectors`` has distinct ``id`` and ``vector``. A vector leaves once its own chance
    of a missed pair is below ``MAX_MISSED``, as that covers its pairs with all others.
    Inside a large group of close vectors that chance hardly falls. So the rounds also end
    when one, with new projections, unites nothing: had many pairs been missed so far, it
    would have met some of them.
    """
    bound = float(np.log(MAX_MISSED))
    rest, groups, done = vectors.select("id", "vector", F.lit(0.0).alias("so_far")), None, 0
    while True:
        met = cut_lineage(_window_links(rest.select("id", "vector"), min_cosine, passes, window, seed + done))
        found = met.where("src <> dst").select("src", "dst")
        if groups is not None:
            found = cut_lineage(_uniting(found, groups))
            if found.isEmpty():
                return groups
            found = found.union(groups)
        groups = cut_lineage(connected_components(found))
        done += passes
        chances = met.groupBy(F.col("src").alias("id")).agg(F.sum("missed").alias("missed"))
        rest = rest.join(chances, "id").select("id", "vector", (F.col("so_far") + F.col("missed")).alias("so_far"))
        rest = cut_lineage(rest.where(F.col("so_far") > bound))
        if rest.isEmpty():
            return groups


def _count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """``(id, links)``: for each of ``members`` (id, vector, copies, component) the copies of the vectors it links with.

    Each pair of tiles is one task's work, so a very large component is shared among many.
    """
    dealt = _tile_pairs(members.select("id", "vector", "copies", "component"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        low = (group["tile"] == group["low"]).to_numpy()
        unit, width = _unit(group)
        copies, ids = group["copies"].to_numpy(), group["id"].to_numpy()
        same = group["low"].iat[0] == group["high"].iat[0]
        rows, columns = np.flatnonzero(low), np.flatnonzero(low if same else ~low)
        links = np.zeros(len(group), dtype=np.int64)
        for k in range(0, len(rows), 512):
            part = rows[k : k + 512]
            near = (unit[part] @ unit[columns].T >= min_cosine) & (width[part][:, None] == width[columns])
            near &= ids[part][:, None] != ids[columns]
            links[part] += near @ copies[columns]
            if not same:
                links[columns] += copies[part] @ near
        return pd.DataFrame({"id": ids, "links": links})

    counted = dealt.groupBy("component", "low", "high").applyInPandas(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for each row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    key reachable, and ``kept`` marks the row that bears it. Equal vectors are merged
    first and compared once. Vectors that are null, zero or hold null or non-finite
    components, and vectors of different lengths, link with nothing.
    """
    rows = table.select(F.col(key).alias("own"), F.col(vector).alias("vector"))
    good = rows.where(usable(F.col("vector")))
    distinct = cut_lineage(good.groupBy("vector").agg(F.min("own").alias("id"), F.count("*").alias("copies")))
    groups = similar_groups(distinct.select("id", "vector"), min_cosine, passes, window)
    linked = cut_lineage(distinct.join(groups.withColumnRenamed("node", "id"), "id"))
    summary = distinct.join(linked.select("id", "component"), "id", "left").join(_count_links(linked, min_cosine), "id", "left")
    summary = summary.select("vector", F.coalesce("component", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = good.join(summary, "vector").select("own", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector"))).select("own", F.lit(0).cast("long"), F.col("own").cast("long"))
    return found.union(alone).select(F.col("own").alias(key), "n_links", "component_id", F.col("own").eqNullSafe(F.col("component_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
