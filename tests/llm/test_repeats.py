from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from made_up_texts import ODD_TEXTS, corpus

from aeolus.llm import repeats
from aeolus.llm.repeats import spans
from aeolus.llm.substring_dedup import remaining_words, repeated_words
from aeolus.llm.suffix_dedup import front_code, merge_runs, remaining_bytes, repeated_bytes, shared_prefix, sorted_runs


def without_repeats(rows, size):
    """Brute force: drop every unit covered by a window that occurs more than once."""
    times = Counter(row[i : i + size] for row in rows for i in range(len(row) - size + 1))
    for row in rows:
        kept = np.ones(len(row), dtype=bool)
        for i in range(len(row) - size + 1):
            if times[row[i : i + size]] > 1:
                kept[i : i + size] = False
        yield [unit for unit, keep in zip(row, kept, strict=True) if keep]


@pytest.mark.parametrize("size", [20, 70])
def test_repeated_bytes_match_brute_force(make_docs, size):
    texts = corpus(3)
    found = repeated_bytes(make_docs(texts), size=size).orderBy("doc_id").collect()
    expected = [bytes(x) for x in without_repeats([(t or "").encode() for t in texts], size)]
    assert [remaining_bytes(r.text, r.repeats) for r in found] == expected


@pytest.mark.parametrize("size", [5, 20])
def test_repeated_words_match_brute_force(make_docs, size):
    texts = corpus(4)
    found = repeated_words(make_docs(texts), size=size).orderBy("doc_id").collect()
    expected = [b" ".join(x).decode() for x in without_repeats([tuple((t or "").encode().split()) for t in texts], size)]
    assert [remaining_words(r.text, r.repeats)[2] for r in found] == expected


@pytest.mark.parametrize("most", [1, 12])
def test_ranges_around_common_anchors_are_parted(make_docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "RANGES_A_TASK", most)
    draw = random.Random(5)
    passage, other = (draw.choices("abcdefgh", k=60) for _ in range(2))
    texts = [" ".join([*draw.choices("xyz", k=k % 7), *passage, *other[: k % 5], *draw.choices("xyz", k=9)]) for k in range(40)] + [" ".join(passage)] * 2 + ODD_TEXTS
    found = repeated_bytes(make_docs(texts), size=50).orderBy("doc_id").collect()
    assert [remaining_bytes(r.text, r.repeats) for r in found] == [bytes(x) for x in without_repeats([(t or "").encode() for t in texts], 50)]
    found = repeated_words(make_docs(texts), size=20).orderBy("doc_id").collect()
    expected = [b" ".join(x).decode() for x in without_repeats([tuple((t or "").encode().split()) for t in texts], 20)]
    assert [remaining_words(r.text, r.repeats)[2] for r in found] == expected


def test_rows_that_repeat_are_removed_as_copies(make_docs):
    docs = make_docs(["one two three four five six"] * 2 + ["seven eight nine ten eleven"], [1, 1, 2])
    found = {(r.doc_id, remaining_words(r.text, r.repeats)[2]) for r in repeated_words(docs, size=4).collect()}
    assert found == {(1, ""), (2, "seven eight nine ten eleven")}


def test_empty_table(make_docs):
    assert repeated_bytes(make_docs([])).count() == 0
    assert repeated_words(make_docs([])).count() == 0


def test_merge_of_front_coded_runs_gives_the_sorted_order():
    draw = random.Random(1)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(0, 9))) for _ in range(draw.randint(0, 40))) for _ in range(5)]
    merged = list(merge_runs([front_code(run) for run in runs]))
    order = [suffix for _, _, _, suffix in merged]
    assert order == sorted(s for run in runs for s in run)
    assert [n for _, _, n, _ in merged] == [shared_prefix(a, b) for a, b in zip([b"", *order], order, strict=False)]
    assert all(runs[run][place] == suffix for run, place, _, suffix in merged)


def test_suffixes_for_many_tasks_are_sent_together():
    draw = random.Random(2)
    rows = [{"task": draw.randrange(50), "content": bytes(draw.choices(b"ab", k=12)), "lead": draw.randrange(4)} for _ in range(400)]
    ranges = pd.DataFrame(rows).assign(anchor=1, copies=1, doc=range(400), mark=0, start=0, count=1)
    (sent,) = sorted_runs(iter([ranges[:150], ranges[:0], ranges[150:]]))
    assert sorted(sent["task"]) == sorted(set(ranges["task"]))
    for run in sent.itertuples():
        order = [suffix for _, _, _, suffix in merge_runs([(run.shared, run.rests)])]
        assert order == sorted(r["content"][r["lead"] :] for r in rows if r["task"] == run.task)
        assert [rows[d]["content"] for d in run.doc] == [left + suffix for left, suffix in zip(run.lefts, order, strict=True)]


def test_spans_join_overlaps():
    packed = np.array([a << 32 | b for a, b in [(5, 9), (0, 2), (8, 12), (2, 3), (20, 21)]])
    assert spans(packed).tolist() == [[0, 3], [5, 12], [20, 21]]
    assert spans(None).shape == (0, 2)
