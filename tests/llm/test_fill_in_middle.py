import hashlib
import re

from pyspark.sql import functions as F

from aeolus.llm.fill_in_middle import PieceTable, arranged_documents, fill_in_middle, restored
from tests.llm.made_up_texts import corpus


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(key, text, seed=7, rate=100, suffix_first=50):
    """The arrangement by plain string work: (n, form, prefix_chars, middle_chars, output)."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = sha(f"{seed}:{'' if key is None else key}")
    h = [int(digits[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or h[2] % 100 >= rate or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made up for the test: texts with marks, parts of marks and odd line ends.
ODD = ["a <P> b", "<S", "<\nP>\n<", "\n", "\n\n\n", "one\r\ntwo\rthree four\x0bfive\n", "é\n漢\n\U0001f600\nend", "line\n" * 40_000]


def test_arrangement_equals_plain_string_work(spark, make_docs):
    texts = [*corpus(1), *ODD] * 3
    ids = [*range(len(texts) - 2), None, 1]
    docs = make_docs(texts, ids)
    for options in ({}, {"seed": 1, "rate": 60, "suffix_first": 20}):
        made = docs.select("doc_id", "text", fill_in_middle(spark, F.col("doc_id"), F.col("text"), **options).alias("m"))
        rows = made.select("*", restored(spark, F.col("m.text"), F.col("m.form")).alias("back")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            n, form, prefix, middle, output = expected(r.doc_id, r.text, **options)
            assert (r.m.n, r.m.form, r.m.prefix_chars, r.m.middle_chars, r.m.text) == (n, form, prefix, middle, output)
            assert (r.m.sha256, r.back.text, r.back.sha256) == (sha(output), r.text or "", sha(r.text or ""))
    assert {r.m.form for r in rows} == {"plain", "psm", "spm"}


def test_piece_table():
    table = PieceTable.of(b"abcdef").cut([2, 2, 5])
    assert [bytes(r) for r in table.runs()] == [b"ab", b"", b"cde", b"f"]
    longer = table.with_pieces([b"-", b"+"]).take([3, 4, 0, 5, 2])
    assert longer.text() == "f-ab+cde"
    assert longer.sha256() == sha("f-ab+cde")
    assert table.buffers == (b"abcdef",)


def test_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in arranged_documents(spark, sf0001).collect()}
    want = {k: expected(k, t) for k, t in texts.items()}
    assert found == {k: (*w[:4], sha(w[4]), sha(texts[k] or "")) for k, w in want.items()}


def test_empty_table(spark, make_docs):
    docs = make_docs(["a"]).limit(0)
    assert docs.select(fill_in_middle(spark, F.col("doc_id"), F.col("text"))).count() == 0
