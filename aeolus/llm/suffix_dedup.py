"""Removal of repeated byte strings with a distributed sparse suffix array.

Suffixes are taken at anchors only (see ``repeats``), which any two equal strings
share. Each task sorts its suffixes into a run and front-codes it: an entry is the
length of the prefix that it shares with the one before, and the rest. Runs are
exchanged in that form and merged with a loser tree that compares two suffixes from
the first byte on that is not known to be equal. From the merged order and its
common-prefix lengths follow the repeated strings, to the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.repeats import SIGNS, mix, outside, spans, with_repeats

MIN_BYTES = 200
_GRAM = 64
#: Suffixes that are sorted at a time, on their way to the tasks that merge them.
SUFFIXES_A_SORT = 20_000
#: What an entry carries besides its suffix.
_PAYLOAD = {"anchor": "long", "copies": "long", "doc": "long", "mark": "int", "start": "int", "count": "int", "lead": "int"}


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end], "little") ^ int.from_bytes(b[known:end], "little")
    return end if not differ else known + ((differ & -differ).bit_length() - 1) // 8


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared-prefix lengths and remainders of sorted suffixes."""
    shared = [shared_prefix(a, b) for a, b in zip([b"", *suffixes[:-1]], suffixes, strict=True)]
    return shared, [s[n:] for s, n in zip(suffixes, shared, strict=True)]


def sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Front-coded runs of the ranges in ``batches``, one row for each merging task.

    A run costs little beside its entries, however many tasks share a sort: their number
    grows with the corpus.
    """
    held: list[pd.DataFrame] = []

    def runs() -> pd.DataFrame:
        block = pd.concat(held, ignore_index=True)
        block["suffix"] = [c[n:] for c, n in zip(block["content"], block["lead"], strict=True)]
        block = block.sort_values("suffix").sort_values("task", kind="stable")
        task = block["task"].to_numpy()
        first = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
        bounds = list(zip(first.tolist(), [*first[1:].tolist(), len(task)], strict=True))
        suffixes, lefts = list(block["suffix"]), [c[:n] for c, n in zip(block["content"], block["lead"], strict=True)]
        coded = [front_code(suffixes[a:b]) for a, b in bounds]
        columns = {"task": task[first], "shared": [c[0] for c in coded], "rests": [c[1] for c in coded], "lefts": [lefts[a:b] for a, b in bounds]}
        return pd.DataFrame(columns | {c: np.split(block[c].to_numpy(), first[1:]) for c in _PAYLOAD})

    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= SUFFIXES_A_SORT:
            yield runs()
            held.clear()
    if held:
        yield runs()


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded sorted runs: ``(run, place, shared, suffix)`` in order.

    ``shared`` is the common-prefix length with the suffix before. Each run's next
    suffix carries the length it shares with the last one put out. Of two such
    suffixes the one that shares more comes first; only equal lengths need a look at
    the bytes, and only beyond that length.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    runs = [*runs, *[([], [])] * (size - len(runs))]
    heads, shares, places, losers = [b""] * size, [0] * size, [-1] * size, [0] * size

    def advance(run: int) -> None:
        places[run] += 1
        lengths, rests = runs[run]
        if places[run] == len(rests):
            shares[run] = -1
            return
        shares[run] = lengths[places[run]]
        heads[run] = heads[run][: shares[run]] + rests[places[run]]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's length becomes what it shares with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if shares[a] < 0:
            return a, b
        both = shared_prefix(heads[a], heads[b], shares[a])
        winner, loser = (a, b) if heads[a][both : both + 1] <= heads[b][both : both + 1] else (b, a)
        shares[loser] = both
        return winner, loser

    for run in range(size):
        advance(run)
    round_ = list(range(size))
    while len(round_) > 1:
        games = [play(a, b) for a, b in zip(round_[::2], round_[1::2], strict=True)]
        half = len(games)
        losers[half : 2 * half] = [b for _, b in games]
        round_ = [a for a, _ in games]
    winner = round_[0]
    while shares[winner] >= 0:
        yield winner, places[winner], shares[winner], heads[winner]
        advance(winner)
        node = (size + winner) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _repeated_starts(entries: pd.DataFrame, shared: np.ndarray, size: int) -> np.ndarray:
    """For entries in suffix order, a matrix that marks repeated windows by their distance before the anchor.

    Two windows that start ``back`` bytes before their anchors are equal if the suffixes
    share ``size - back`` bytes and the ``back`` bytes before the anchors are equal.
    """
    lead, count = entries["lead"].to_numpy(), entries["count"].to_numpy()
    depth = int(lead.max()) + 1
    before = np.zeros((len(entries), depth), dtype=np.uint64)
    for row, (content, n) in enumerate(zip(entries["content"], lead, strict=True)):
        if n:
            before[row, 1 : n + 1] = SIGNS[np.frombuffer(content, np.uint8)[::-1]]
    before *= np.cumprod(np.append(np.uint64(1), np.full(depth - 1, np.uint64(0x9E3779B97F4A7C15))))
    np.cumsum(before, axis=1, out=before)
    anchors = entries["anchor"].to_numpy().view(np.uint64)
    repeated = np.zeros((len(entries), depth), dtype=bool)
    for back in range(depth):
        rows = np.flatnonzero((lead >= back) & (lead - count < back))
        group = np.cumsum(shared < size - back).astype(np.uint64)[rows]
        _, kind, times = np.unique(mix(before[rows, back] + mix(group + anchors[rows])), return_inverse=True, return_counts=True)
        repeated[rows, back] = times[kind] > 1
    return repeated


def _compare(size: int):
    def compare(ranges: DataFrame) -> DataFrame:
        columns = ", ".join(f"{c} array<{kind}>" for c, kind in _PAYLOAD.items())
        runs = ranges.mapInPandas(sorted_runs, f"task int, shared array<int>, rests array<binary>, lefts array<binary>, {columns}")

        def merge(group: pd.DataFrame) -> pd.DataFrame:
            coded = [(list(map(int, lengths)), list(rests)) for lengths, rests in zip(group["shared"], group["rests"], strict=True)]
            order = [(run, place, shared) for run, place, shared, _ in merge_runs(coded)]
            first = np.append(0, np.cumsum([len(r) for _, r in coded]))
            rows = np.array([first[run] + place for run, place, _ in order])
            entries = pd.DataFrame({c: np.concatenate([np.asarray(x) for x in group[c]]) for c in _PAYLOAD})
            entries["content"] = [left for lefts in group["lefts"] for left in lefts]
            entries = entries.iloc[rows].reset_index(drop=True)
            repeated = _repeated_starts(entries, np.array([s for _, _, s in order]), size)
            repeated[entries["copies"].to_numpy() > 1] = False
            edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, near = np.nonzero(edge == 1)
            far = np.nonzero(edge == -1)[1] - 1
            found = entries.iloc[row]
            anchor = (found["start"] + found["lead"]).to_numpy()
            return pd.DataFrame({"doc": found["doc"].to_numpy(), "mark": found["mark"].to_numpy(), "start": anchor - far, "end": anchor - near + size})

        return runs.groupBy("task").applyInPandas(merge, "doc long, mark int, start int, end int")

    return compare


def byte_units(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = MIN_BYTES, name: str = "repeats") -> DataFrame:
    """Add a column with the bytes of each text that a repeated string of ``size`` bytes covers.

    A string is repeated if it starts at another place as well, in the same text or
    another. Texts count as UTF-8, and null or shorter ones have no repeats. Rows that
    repeat are documents of their own. ``remaining_bytes`` applies the column.
    """
    return with_repeats(docs, key, text, byte_units, size, min(_GRAM, size), _compare(size), name)


def remaining_bytes(text: str | None, repeats: np.ndarray | None) -> bytes:
    """The bytes of a text that its repeats leave."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return b"".join(data[a:b] for a, b in outside(spans(repeats), len(data)))


def remaining_text(text: Column, repeats: Column) -> Column:
    """Each text without its repeats; characters cut in two are dropped, and null stays null."""

    @F.pandas_udf("string")
    def strip(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or r is None else remaining_bytes(t, r).decode("utf-8", "ignore") for t, r in zip(texts, found, strict=True)], dtype=object)

    return strip(text, repeats)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and digest of every document after removal of repeated strings."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, repeats in zip(texts, found, strict=True):
            whole, kept = len((text or "").encode("utf-8", "surrogatepass")), remaining_bytes(text, repeats)
            rows.append((whole, whole - len(kept), len(spans(repeats)), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return repeated_bytes(docs).select("doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")
