"""Find stretches of a given length that occur more than once in a corpus.

A text is a row of units (bytes or words), and a window is ``size`` consecutive
units. Every window owns an anchor: the short gram in it with the smallest hash.
Equal windows own equal anchors at the same place, so

1. windows whose anchor occurs once in the corpus are unique, which settles most
   of the text from a count of anchors;
2. neighbouring windows with one anchor form a range, and ranges that are equal as
   a whole are repeated as a whole;
3. only ranges that share an anchor but differ, at the edges of repeated passages,
   are compared unit by unit, each different range once. Ranges around an anchor
   that very many texts share are first parted by more of their content.

The comparison of step 3 is left to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.llm.codepoints import bound_batches
from aeolus.session import cut_lineage

#: Turns a text into an array of its units: bytes, or 64-bit values for longer units.
Units = Callable[[str], np.ndarray]

_SLICE = 1 << 18
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(_SLICE * 2, np.uint64(_BASE))))
_INVERSES = np.cumprod(np.append(np.uint64(1), np.full(_SLICE * 2, np.uint64(pow(_BASE, -1, 1 << 64)))))
SIGNS = np.random.default_rng(3).integers(1, 1 << 63, 256).astype(np.uint64)
#: Ranges that one task compares at a time, on average, and at most around one anchor.
RANGES_A_TASK = 20_000


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Rolling:
    """Hashes of any stretches of a row of at most two slices of units."""

    def __init__(self, values: np.ndarray) -> None:
        values = SIGNS[values] if values.dtype == np.uint8 else values
        self.sums = np.append(np.uint64(0), np.cumsum(values * _POWERS[: len(values)]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _INVERSES[starts])


def _ranges(values: np.ndarray, ends: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """``(start, count, lead, anchor hash, range hash)`` of the window ranges in pieces that end at ``ends``."""
    rolling = Rolling(values)
    grams = np.arange(len(values) - gram + 1)
    least = (rolling.of(grams, grams + gram) & ~_PLACE) | grams.astype(np.uint64)
    width, done = size - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    anchor = (least & _PLACE).astype(np.int64)
    windows = np.arange(len(anchor))
    piece = np.searchsorted(ends, windows, side="right")
    whole = windows + size <= ends[piece]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[whole[first]], last[whole[first]]
    lead = anchor[first] - first
    return first, last - first + 1, lead, rolling.of(anchor[first], anchor[first] + gram), rolling.of(first, last + size) + lead.astype(np.uint64)


def anchored_ranges(docs: DataFrame, units: Units, size: int, gram: int) -> DataFrame:
    """``(anchor, range, doc, mark, start, count, lead)`` of every range of windows in ``(doc, mark, text)``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts: list[np.ndarray] = []
            owners: list[tuple[int, int]] = []
            held = 0

            def flush() -> pd.DataFrame:
                ends = np.cumsum([len(p) for p in parts])
                start, count, lead, anchor, whole = _ranges(np.concatenate(parts), ends, size, gram)
                piece = np.searchsorted(ends, start, side="right")
                row, shift = np.array(owners).T
                return pd.DataFrame(
                    {
                        "anchor": anchor.view(np.int64),
                        "range": whole.view(np.int64),
                        "doc": batch["doc"].to_numpy()[row[piece]],
                        "mark": batch["mark"].to_numpy()[row[piece]],
                        "start": start - np.append(0, ends)[piece] + shift[piece],
                        "count": count,
                        "lead": lead,
                    }
                )

            for row, text in enumerate(batch["text"]):
                values = units(text) if text else ()
                for at in range(0, len(values) - size + 1, _SLICE):
                    parts.append(values[at : at + _SLICE + size - 1])
                    owners.append((row, at))
                    held += len(parts[-1])
                    if held >= _SLICE // 2:
                        yield flush()
                        parts, owners, held = [], [], 0
            if parts:
                yield flush()

    return docs.mapInPandas(find, "anchor long, range long, doc long, mark int, start int, count int, lead int")


def _identity(key: str, text: str) -> tuple[Column, Column]:
    """Two hashes that tell documents apart: rows with equal keys and texts are copies."""
    return F.xxhash64(key, text), F.hash(text)


def _cuts(ranges: DataFrame, size: int, width: int) -> DataFrame:
    """Cut ranges where the distance of their windows from the anchor is a multiple of ``width``.

    All windows of a cut hold its core, the units between the last window's start and the
    first one's end. With the core in ``anchor``, equal windows still have equal anchors.
    """
    col = F.col
    least = col("lead") - col("count") + 1
    cut = ranges.withColumn("cell", F.explode(F.sequence(F.floor(least / width).cast("int"), F.floor(col("lead") / width).cast("int"))))
    cut = cut.withColumn("far", F.least("lead", (col("cell") + 1) * width - 1)).withColumn("n", col("far") - F.greatest(least, col("cell") * width) + 1)
    unit = (F.length("content") / (col("count") + size - 1)).cast("int")
    cut = cut.withColumns({"unit": unit, "content": col("content").substr((col("lead") - col("far")) * unit + 1, (col("n") + size - 1) * unit)})
    core = col("content").substr((col("far") - col("cell") * width) * col("unit") + 1, (size - width + 1) * col("unit"))
    return cut.select(
        F.xxhash64("anchor", "cell", core).alias("anchor"),
        F.xxhash64("far", "n", "content").alias("range"),
        "copies",
        "doc",
        "mark",
        (col("start") + col("lead") - col("far")).alias("start"),
        col("n").alias("count"),
        col("far").alias("lead"),
        "content",
    )


def _part_common(ranges: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Part ranges until no anchor has more than ``RANGES_A_TASK`` different ones.

    Narrower cuts have longer cores, and the core of a single window is the window, so
    any group comes apart. Returns the ranges left to compare, and ``(doc, mark, start,
    end)`` of those found equal as a whole on the way.
    """
    left, width, mixed, equal = ranges, size, [], []
    while True:
        width = -(-width // 2)
        cuts = cut_lineage(_cuts(left, size, width))
        kinds = cut_lineage(cuts.groupBy("anchor", "range").agg(F.sum("copies").alias("copies"), F.min(F.struct("doc", "mark", "start")).alias("first")))
        known = cuts.drop("copies").join(kinds, ["anchor", "range"])
        equal.append(known.where("copies > 1").select("doc", "mark", "start", (F.col("start") + F.col("count") - 1 + size).alias("end")))
        sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
        different = known.where(F.struct("doc", "mark", "start") == F.col("first")).join(sizes, "anchor").select(*ranges.columns, "kinds")
        mixed.append(different.where(F.col("kinds") <= RANGES_A_TASK).drop("kinds"))
        if sizes.where(F.col("kinds") > RANGES_A_TASK).isEmpty():
            return reduce(DataFrame.union, mixed), reduce(DataFrame.union, equal)
        left = different.where(F.col("kinds") > RANGES_A_TASK).drop("kinds")


def with_repeats(
    docs: DataFrame,
    key: str,
    text: str,
    units: Units,
    size: int,
    gram: int,
    compare: Callable[[DataFrame], DataFrame],
    name: str = "repeats",
) -> DataFrame:
    """All rows and columns of ``docs``, and as column ``name`` what repeated windows cover.

    The column is an array of longs, each with a span's start in its upper 32 bits and
    its end in the lower (see ``spans``), or null where nothing repeats.

    ``compare`` gets ``(task, anchor, copies, doc, mark, start, count, lead, content)``, one
    row for each different range whose anchor has several; ``content`` holds the text's
    units from ``start`` on, and ``task`` never parts an anchor's ranges. It returns
    ``(doc, mark, start, end)`` for the repeated windows of ranges that occur once.
    """
    bound_batches(docs.sparkSession)
    doc, mark = _identity(key, text)
    texts = docs.select(doc.alias("doc"), mark.alias("mark"), F.col(text).alias("text")).where("text is not null")
    ranges = anchored_ranges(texts, units, size, gram)
    # Read back, so that a join with a very common anchor can be split among tasks.
    common = cut_lineage(ranges.groupBy("anchor").count().where(F.col("count") > 1).select("anchor"))
    found = cut_lineage(ranges.join(common, "anchor"))
    place = ["anchor", "copies", "start", "count", "lead"]
    kinds = cut_lineage(found.groupBy("anchor", "range").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "mark", "start", "count", "lead")).alias("at")))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unsettled = cut_lineage(kinds.join(mixed, "anchor").select("anchor", "copies", "at.*", "kinds"))
    total, most = unsettled.agg(F.count("*"), F.max("kinds")).first()
    tasks = total // RANGES_A_TASK + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, mark, places, text in zip(batch["doc"], batch["mark"], batch["places"], batch["text"], strict=True):
                values = units(text)
                for p in places:
                    rows.append((*(p[c] for c in place), doc, mark, values[p["start"] : p["start"] + p["count"] + size - 1].tobytes()))
            yield pd.DataFrame(rows, columns=[*place, "doc", "mark", "content"])

    def content(part: DataFrame) -> DataFrame:
        wanted = part.groupBy("doc", "mark").agg(F.collect_list(F.struct(*place)).alias("places"))
        return wanted.join(texts, ["doc", "mark"]).mapInPandas(read, "anchor long, copies long, start int, count int, lead int, doc long, mark int, content binary")

    copied = kinds.where("copies > 1").select("anchor", "range")
    covered = found.join(copied, ["anchor", "range"]).select("doc", "mark", "start", (F.col("start") + F.col("count") - 1 + size).alias("end"))
    different = content(unsettled.where(F.col("kinds") <= RANGES_A_TASK))
    if (most or 0) > RANGES_A_TASK:
        parted, equal = _part_common(content(unsettled.where(F.col("kinds") > RANGES_A_TASK)), size)
        different, covered = different.unionByName(parted), covered.union(equal)
    edges = compare(different.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)).cast("int")))
    covered = covered.union(edges.select("doc", "mark", "start", "end"))
    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    covered = cut_lineage(covered.groupBy(F.col("doc").alias("_repeats_doc"), F.col("mark").alias("_repeats_mark")).agg(F.collect_list(packed).alias(name)))
    return docs.join(covered, (doc == F.col("_repeats_doc")) & (mark == F.col("_repeats_mark")), "left").drop("_repeats_doc", "_repeats_mark")


def spans(packed: np.ndarray | None) -> np.ndarray:
    """Sorted disjoint ``(start, end)`` rows that cover the same units; touching spans join."""
    if packed is None or not len(packed):
        return np.zeros((0, 2), dtype=np.int64)
    packed = np.sort(np.asarray(packed, dtype=np.int64))
    start, reach = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return np.stack([start[new], reach[np.append(new[1:], len(packed)) - 1]], axis=1)


def outside(covered: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches of ``length`` units that ``spans`` leave."""
    edges = [0, *covered.ravel().tolist(), length]
    return [(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True) if a < b]
