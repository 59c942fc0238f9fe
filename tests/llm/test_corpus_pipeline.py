from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns, name
        assert 0.8 * before <= docs.count() <= before, name
        before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == before


def test_near_duplicates_with_missing_and_shared_ids(spark, odd, make_docs):
    # Made-up texts; only equal ones are near-duplicates.
    one, two, three, four, five = ("alpha beta gamma", "red green blue", "north south east", "iron copper tin", "oak ash elm")
    rows = [(None, one), (None, two), (7, three), (7, four), (7, four), (8, three), (None, four), (None, five), (None, five), (9, two), (None, None)]
    docs = make_docs([text for _, text in rows], [i for i, _ in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, odd)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(None, one), (9, two), (7, three), (7, four), (None, five), (None, None)], key=str)


def test_texts_in_no_learned_language_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    draw = random.Random(6)
    # Made-up texts: random letters of two alphabets, and languages that no document is in.
    letters = ["".join(draw.choices(alphabet, k=draw.randint(2, 9))) for alphabet in ("abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψω") for _ in range(900)]
    foreign = [" ".join(letters[k : k + 30]) for k in range(0, len(letters), 30)] + [
        "Talo on punainen ja koira juoksee metsässä nopeasti kun aurinko paistaa kirkkaasti taivaalla.",
        "Evin önünde büyük bir ağaç var ve çocuklar her gün orada oynuyorlar çünkü hava güzel.",
        "Szybki brązowy lis przeskakuje nad leniwym psem, a potem biegnie przez ciemny las do domu.",
        "", "12 345", None,
    ]
    added = spark.createDataFrame([(-1 - k, text, None, "made up", 0) for k, text in enumerate(foreign)], docs.schema)
    kept = corpus_pipeline.drop_unknown_language(spark, docs.union(added), sf001)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * docs.where("text rlike '[a-z]'").count()


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).count() == 0, name
    assert corpus_pipeline.pack(spark, docs, sf0001).count() == 0
