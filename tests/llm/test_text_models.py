from __future__ import annotations

import random

import numpy as np
from made_up_texts import ODD_TEXTS
from pyspark.sql import functions as F

from aeolus.llm.language_id import UNDETERMINED, document_languages, predict_language, train_language_model
from aeolus.llm.toxicity import document_toxicity, toxicity_score, train_toxicity_model


def test_held_out_languages_are_recognised(spark, sf001):
    found = document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts_have_a_language_or_none(spark, make_docs, sf001):
    model = train_language_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = make_docs(ODD_TEXTS).withColumn("p", predict_language(spark, model, F.col("text"))).orderBy("doc_id").collect()
    assert [r.p.lang == UNDETERMINED for r in rows] == [True, True, True, False, False, True, False, False]
    assert all(0 <= r.p.score <= 1 for r in rows)
    assert rows[3].p == rows[4].p


def test_language_without_training_rows(spark, make_docs):
    docs = make_docs(ODD_TEXTS)
    assert train_language_model(docs) is None
    assert {r.p.lang for r in docs.select(predict_language(spark, None, F.col("text")).alias("p")).collect()} == {UNDETERMINED}


def test_toxic_words_are_learned_from_positive_and_unlabelled_texts(spark, make_docs):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    # Made-up insults stand for toxic language.
    bad = ["grumblewort", "snotfizzle", "dunderclod"]
    toxic = [draw.random() < 0.2 for _ in range(600)]
    texts = [" ".join([*draw.choices(words, k=30), *(draw.sample(bad, 2) if t else [])]) for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 2] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = make_docs([*texts, *ODD_TEXTS])
    model = train_toxicity_model(docs, labels)
    score = np.array([r[0] for r in docs.orderBy("doc_id").select(toxicity_score(spark, model, F.col("text"))).collect()])
    assert ((score[:600] >= 0.7) == toxic).mean() > 0.98
    assert (score[600:] < 0.7).all()


def test_toxicity_without_examples(spark, make_docs):
    docs = make_docs(ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r[0] < 0.01 for r in docs.select(toxicity_score(spark, train_toxicity_model(docs, none), F.col("text"))).collect()} == {True}


def test_every_document_gets_a_score(spark, odd):
    rows = document_toxicity(spark, odd).toPandas()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert rows["score"].between(0, 1).all()
    assert ((rows["score"] >= 0.7) == (rows["predicted"] == 1)).all()
