import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeolus.llm import token_counts
from aeolus.llm.token_counts import count_tokens, document_token_counts, stored_counts
from aeolus.session import new_workspace
from tests.llm.made_up_texts import corpus

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
SPECIAL = "made up for the test: <|endoftext|> twice <|endoftext|>"


def expected(file, texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, file))
    tokenizer.no_truncation()
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(spark, make_docs, file):
    texts = [*corpus(3), SPECIAL, "x" * 30_000, "  \r\n\t  end  "]
    found = count_tokens(make_docs(texts), os.path.join(FOLDER, file), new_workspace(spark, "test")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == expected(file, texts)
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in texts]


def test_counts_of_a_piece_model(spark, make_docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    texts = corpus(4)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    found = count_tokens(make_docs(texts), file, new_workspace(spark, "test")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [len(model.encode(t or "")) for t in texts]


def cache_rows(spark, cache):
    return spark.read.parquet(cache).groupBy("tokenizer").agg(F.count("*").alias("n"), F.countDistinct("digest").alias("texts")).collect()


def test_only_new_texts_are_encoded(spark, make_docs):
    cache = new_workspace(spark, "test")
    texts = corpus(5)
    count_tokens(make_docs(texts[:40]), BYTES, cache)
    (half,) = cache_rows(spark, cache)
    # A count that no encoder would give shows that stored ones are used.
    known = spark.createDataFrame([(texts[41],)], "text string").select(F.unhex(F.sha2("text", 256)).alias("digest"), F.lit(-5).cast("long").alias("n_tokens"))
    known.write.mode("append").parquet(f"{cache}/tokenizer={half.tokenizer}")
    found = {r.doc_id: r.n_tokens for r in count_tokens(make_docs(texts), BYTES, cache).collect()}
    assert found.pop(41) == -5
    assert found == {k: n for k, n in enumerate(expected("byte_bpe_50k.json", texts)) if k != 41}
    (whole,) = cache_rows(spark, cache)
    assert whole.n == whole.texts == len({t or "" for t in texts})
    count_tokens(make_docs(texts), os.path.join(FOLDER, "word_bpe_49k.json"), cache)
    assert len(cache_rows(spark, cache)) == 2


def test_texts_that_the_tokenizer_cannot_tell_apart_are_stored_once(spark, make_docs):
    cache = new_workspace(spark, "test")
    texts = ["One  two", "one two", "ONE\ntwo ", "other"]
    one_space = lambda text: F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    found = count_tokens(make_docs(texts), os.path.join(FOLDER, "word_bpe_49k.json"), cache, normalise=one_space)
    assert [r.n_tokens for r in found.orderBy("doc_id").collect()] == expected("word_bpe_49k.json", texts)
    assert cache_rows(spark, cache)[0].n == 2


def test_repeated_keys_common_texts_and_twice_stored_counts(spark, make_docs, monkeypatch):
    cache = new_workspace(spark, "test")
    docs = make_docs(["same"] * 50 + ["other", None], ids=[1] * 50 + [1, None])
    count_tokens(docs, BYTES, cache)
    version = cache_rows(spark, cache)[0].tokenizer
    stored_counts(spark, cache, version).write.mode("append").parquet(f"{cache}/tokenizer={version}")
    for share in (0.0, 0.5, 1.0):
        monkeypatch.setattr(token_counts, "COMMON_SHARE", share)
        assert sorted(r.n_tokens for r in count_tokens(docs, BYTES, cache).collect()) == [0] + [1] * 51


def test_empty_table(spark, make_docs):
    assert count_tokens(make_docs(["a"]).limit(0), BYTES, new_workspace(spark, "test")).count() == 0


def test_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = document_token_counts(spark, sf0001).collect()
    counts = dict(zip(texts, expected("byte_bpe_50k.json", texts.values()), strict=True))
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {
        k: (len(t.encode()), counts[k], counts[k] > 512) for k, t in texts.items()
    }
