from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
import xxhash
from made_up_texts import corpus
from pyspark.sql import functions as F

from aeolus.llm.components import connected_components
from aeolus.llm.embedding_dedup import near_duplicate_vectors
from aeolus.llm.nearest_neighbours import nearest_neighbours
from aeolus.llm.simhash import fingerprint_links, near_duplicate_groups, text_fingerprint


def smallest_reachable(links: np.ndarray) -> list[int]:
    """Brute force over a matrix of links."""
    root = np.arange(len(links))
    for _ in links:
        root = np.array([min(root[i], *root[row]) if row.any() else root[i] for i, row in enumerate(links)])
    return root.tolist()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = dict(connected_components(spark.createDataFrame(links, "src long, dst long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200, 202: 200}


def test_fingerprint_counts_bits_over_all_shingles():
    text = "The cat SAT on the mat the cat sat \u00c9"
    words = "the cat sat on the mat the cat sat \u00c9".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert text_fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0
    assert text_fingerprint("one two") == xxhash.xxh64_intdigest("one two", 42)


def test_simhash_groups_match_brute_force(make_docs):
    texts = corpus(5)
    rows = near_duplicate_groups(make_docs(texts)).orderBy("doc_id").collect()
    prints = np.array([text_fingerprint(t) for t in texts], dtype=np.uint64)
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == smallest_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 2)


def test_fingerprints_link_by_all_64_bits(spark):
    # Made-up fingerprints: pairs that differ in the top bit and one other, and one pair that differs in the top three.
    bases = [int(b) for b in np.random.default_rng(2).integers(0, 1 << 63, 64)]
    pairs = [(b, b ^ 1 << 63 ^ 1 << bit) for bit, b in enumerate(bases[:63])]
    far = (bases[63], bases[63] ^ 7 << 61)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(signed(x),) for pair in [*pairs, far] for x in pair], "fp long")
    found = {frozenset(edge) for edge in fingerprint_links(prints).collect()}
    assert found == {frozenset(map(signed, pair)) for pair in pairs}


def test_simhash_of_an_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Groups of near copies, exact copies, ties and vectors that take no part."""
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((30, 16))
    rows = [(c + draw.standard_normal(16) * 0.1 * (k % 4)).tolist() for k, c in enumerate(np.repeat(centres, 6, axis=0))]
    rows += [rows[0], rows[7], None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, id string")


def unit_vectors(table):
    rows = [r.embedding for r in table.orderBy("vec_id").collect()]
    good = [v is not None and len(v) == 16 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in rows]
    return np.array([v if g else [0.0] * 16 for v, g in zip(rows, good, strict=True)]), np.array(good)


def test_vector_groups_match_brute_force(vectors):
    matrix, good = unit_vectors(vectors)
    unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    rows = near_duplicate_vectors(vectors).orderBy("vec_id").collect()
    assert [r.n_links for r in rows] == links.sum(axis=1).tolist()
    assert [r.component_id for r in rows] == smallest_reachable(links)
    assert [r.kept for r in rows] == [r.component_id == r.vec_id for r in rows]
    assert not links[~good].any()


def test_pairs_in_a_crowded_group_are_found(spark):
    # Made-up vectors: 16,000 with mutual cosine near 0.7, of which 400 pairs lie near 0.91, and 4,000 spread evenly.
    draw = np.random.default_rng(6)
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    own = unit(draw.standard_normal((16_000, 64)))
    own[:400] = unit(0.7 * own[400:800] + np.sqrt(1 - 0.7**2) * own[:400])
    crowd = np.sqrt(0.7) * unit(draw.standard_normal((1, 64))) + np.sqrt(0.3) * own
    rows = unit(np.concatenate([crowd, draw.standard_normal((4_000, 64))]))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(rows)), "embedding": list(rows)}))
    found = near_duplicate_vectors(table).toPandas().set_index("vec_id")["component_id"].sort_index().to_numpy()
    pairs = [np.argwhere(np.triu(rows[k : k + 1000] @ rows.T >= 0.9, k + 1)) + [k, 0] for k in range(0, len(rows), 1000)]
    left, right = np.concatenate(pairs).T
    assert len(left) > 200
    assert np.mean(found[left] == found[right]) >= 0.99


def test_neighbours_match_brute_force(vectors):
    matrix, good = unit_vectors(vectors)
    found: dict[int, list] = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 5 == 0, neighbours=8).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for query in range(0, len(matrix), 5):
        if good[query] and query in found:
            score = (matrix * matrix[query]).sum(axis=1)
            order = [i for i in np.lexsort((np.arange(len(matrix)), -score)) if good[i] and i != query][:8]
            hits.append(len(set(order) & set(found[query])) / 8)
    assert np.mean(hits) > 0.97


def test_vectors_of_an_empty_table(vectors):
    empty = vectors.where("vec_id < 0")
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_neighbours(empty, F.lit(True)).count() == 0
