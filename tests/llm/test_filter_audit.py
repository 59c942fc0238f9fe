import random
import re
from itertools import permutations

import pytest

from aeolus.llm.filter_audit import document_filter_audit, filter_interactions, stream_counters
from aeolus.session import new_workspace

DOCUMENTS = "doc_id long, text string, source string, mask string"


def failures(docs):
    """Each row's failed filters by plain Python."""
    first = {}
    for key, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", float("inf")), float("inf") if key is None else key)
    out = []
    for key, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < (float("inf") if key is None else key),
        }
        out.append({name for name, fails in tests.items() if fails})
    return out


def brute_force(docs, labels):
    failed = failures(docs)
    rows = {}
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], f) for d, f in zip(docs, failed, strict=True) if (d[2] or "") == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for k, name in enumerate(order):
                earlier = set(order[:k])
                gone = [key for key, f in own if name in f and not f & earlier]
                rows[part, "".join(order), k + 1] = (
                    sum(not f & (earlier | {name}) for _, f in own), len(gone), sum(name in f and bool(f & earlier) for _, f in own),
                    sum(f == {name} for _, f in own), sum(labels.get(key, (0, 0))[0] == 1 for key in gone), sum(labels.get(key, (0, 0))[1] == 1 for key in gone),
                )
                removed[name] += len(gone)
        for order in permutations("ABCDE"):
            for k, name in enumerate(order):
                rows[part, "".join(order), k + 1] += (removed[name],)
    return rows


def found_rows(audit):
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in audit.collect()}


def made_up(seed):
    draw = random.Random(seed)
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 210, 260]))) + draw.choice(["", " #", " ABC" * 40]) for _ in range(12)]
    texts += ["again " * 250, " ", "", None, " \t\n", "x" * 200_000]
    docs = [(k, draw.choice(texts), draw.choice(["web", "book", "", None]), "y") for k in range(150)]
    # Copies that arrive before the document they are copies of.
    return sorted(docs, key=lambda d: -d[0]) + [(None, texts[0], "web", "y"), (7, "twice", "web", "y"), (7, "twice", "web", "y")]


def test_late_smaller_ids_take_earlier_counts_back(spark):
    docs = made_up(1)
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 150, 3)}
    folder = new_workspace(spark, "test")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")

    def run(files_at_a_time):
        stream = spark.readStream.schema(DOCUMENTS).option("maxFilesPerTrigger", files_at_a_time).parquet(folder)
        return found_rows(filter_interactions(stream_counters(stream, marks, workspace), "ABCDE"))

    workspace = new_workspace(spark, "test")
    for part in range(2):
        spark.createDataFrame(docs[part * 50 : part * 50 + 50], DOCUMENTS).coalesce(1).write.mode("append").parquet(folder)
    assert run(1) == brute_force(docs[:100], labels)
    spark.createDataFrame(docs[100:], DOCUMENTS).coalesce(1).write.mode("append").parquet(folder)
    # The stopped stream goes on from its checkpoint; a new one reads everything at once.
    assert run(1) == brute_force(docs, labels)
    workspace = new_workspace(spark, "test")
    assert run(100) == brute_force(docs, labels)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_stored_documents(spark, request, data):
    root = request.getfixturevalue(data)
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    assert found_rows(document_filter_audit(spark, root)) == brute_force(docs, labels)
