"""Texts as flat arrays of code points, so that numpy can work on many at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

#: Texts sent to a Python worker at a time.
TEXTS_A_BATCH = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in smaller batches than Spark's default, which holds too much where texts are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_A_BATCH:
        spark.conf.set(name, TEXTS_A_BATCH)


class Slice(NamedTuple):
    """A run of text pieces laid end to end.

    Piece ``i`` belongs to row ``rows[i]`` and fills ``codes[starts[i]:ends[i]]``;
    ``tail`` further code points follow it: the text's own continuation if the
    text was cut there, else spaces.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def slices(texts: Iterable[str | None], tail: int, size: int = 1 << 18) -> Iterator[Slice]:
    """Whole texts, lower-cased, in slices of about ``size`` code points.

    Null and empty texts have no piece. A longer text is cut at white space (or
    anywhere, where a single word exceeds ``size``), so memory does not grow with
    the length of one text.
    """
    parts: list[str] = []
    spans: list[tuple[int, int, int]] = []
    at = 0

    def flush() -> Slice:
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
        starts, ends, rows = np.array(spans, dtype=np.int64).T
        return Slice(codes, starts, ends, rows)

    for row, text in enumerate(texts):
        if not text:
            continue
        text = text.lower()
        begin = 0
        while begin < len(text):
            end = min(begin + size, len(text))
            if end < len(text):
                end = max(text.rfind(" ", begin + 1, end), begin) + 1 if " " in text[begin + 1 : end] else end
            piece = text[begin : end + tail]
            piece += " " * (end + tail - begin - len(piece))
            parts.append(piece)
            spans.append((at, at + end - begin, row))
            at += len(piece)
            begin = end
            if at >= size:
                yield flush()
                parts, spans, at = [], [], 0
    if spans:
        yield flush()


def sums_by_piece(values: np.ndarray, piece: Slice) -> np.ndarray:
    """Sum ``values`` (one row for each code point) over each piece of a slice."""
    bounds = np.stack([piece.starts, piece.ends], axis=1).ravel()[:-1]
    return np.add.reduceat(values[: piece.ends[-1]], bounds, axis=0, dtype=np.float64)[::2]
