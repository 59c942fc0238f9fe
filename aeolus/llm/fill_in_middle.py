"""Fill-in-the-middle training texts, made by moving pieces of a document.

A document is a piece table: a list of descriptors ``(buffer, start, end)`` over bytes
that never change, one buffer with its text and one with the sentinels. Cutting splits
descriptors and an arrangement permutes them; the inverse permutation gives the
document back. Digests run over the descriptors, piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.codepoints import bound_batches

#: Marks in front of the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Where the pieces come from: prefix, middle, suffix (0 to 2), then the three sentinels (3 to 5).
ORDERS = {PREFIX_FIRST: (3, 0, 4, 2, 5, 1), SUFFIX_FIRST: (4, 2, 3, 0, 5, 1)}


class PieceTable(NamedTuple):
    """A text as descriptors over immutable buffers."""

    buffers: tuple[bytes, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, data: bytes) -> PieceTable:
        return cls((data,), ((0, 0, len(data)),))

    def cut(self, offsets: Sequence[int]) -> PieceTable:
        """Split the first piece at rising offsets from its start; equal ones leave an empty piece."""
        buffer, start, end = self.pieces[0]
        edges = [start, *(start + at for at in offsets), end]
        return self._replace(pieces=(*((buffer, a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)), *self.pieces[1:]))

    def with_pieces(self, parts: Sequence[bytes]) -> PieceTable:
        """Append ``parts``, which share one new buffer."""
        ends = np.cumsum([0, *map(len, parts)]).tolist()
        added = ((len(self.buffers), a, b) for a, b in zip(ends[:-1], ends[1:], strict=True))
        return PieceTable((*self.buffers, b"".join(parts)), (*self.pieces, *added))

    def take(self, order: Sequence[int]) -> PieceTable:
        return self._replace(pieces=tuple(self.pieces[k] for k in order))

    def runs(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield memoryview(self.buffers[buffer])[start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for run in self.runs():
            digest.update(run)
        return digest.hexdigest()

    def text(self) -> str:
        return b"".join(self.runs()).decode("utf-8", "surrogatepass")


def line_ends(data: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; the last one needs none."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return ends if not data or data.endswith(b"\n") else np.append(ends, len(data))


def characters(run: memoryview) -> int:
    return int(np.count_nonzero(np.frombuffer(run, np.uint8) & 0xC0 != 0x80))


def arrangement(data: bytes, key: str, seed: int, rate: int, suffix_first: int) -> tuple[str, int, PieceTable]:
    """The form of a document, its number of lines, and its piece table.

    Four numbers drawn from a hash of seed and key choose two line boundaries, whether
    to arrange at all, and which part goes first.
    """
    ends = line_ends(data)
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, chance, side = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    table = PieceTable.of(data)
    marks = [s.encode() for s in SENTINELS]
    if not data or chance % 100 >= rate or any(mark in data for mark in marks):
        return PLAIN, len(ends), table
    form = SUFFIX_FIRST if side % 100 < suffix_first else PREFIX_FIRST
    at = np.append(0, ends)[sorted((one % (len(ends) + 1), two % (len(ends) + 1)))]
    return form, len(ends), table.cut(at.tolist()).with_pieces(marks).take(ORDERS[form])


def reopened(output: bytes, form: str) -> PieceTable:
    """The piece table of the document that an arranged text came from."""
    table = PieceTable.of(output)
    if form == PLAIN:
        return table
    order = ORDERS[form]
    offsets: list[int] = []
    for k in order[::2]:
        mark = SENTINELS[k - 3].encode()
        at = output.index(mark, offsets[-1] if offsets else 0)
        offsets += [at, at + len(mark)]
    return table.cut(offsets[1:]).take([order.index(k) for k in range(3)])


def fill_in_middle(spark: SparkSession, key: Column, text: Column, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> Column:
    """A struct column with the arranged text, its form and what it is made of.

    ``rate`` per cent of the documents are arranged, of these ``suffix_first`` per cent
    with the suffix in front. The others are ``plain``: the text itself, with null
    lengths. So are empty texts, null ones (which count as empty) and texts that hold a
    sentinel. A null key draws like an empty one; equal keys draw alike. Fields: ``form``,
    ``n`` lines, ``prefix_chars``, ``middle_chars``, ``text`` and its ``sha256``.
    """
    bound_batches(spark)

    @F.pandas_udf("form string, n long, prefix_chars long, middle_chars long, text string, sha256 string")
    def arrange(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for k, whole in zip(keys, texts, strict=True):
            form, n, table = arrangement((whole or "").encode("utf-8", "surrogatepass"), k or "", seed, rate, suffix_first)
            sizes = None, None
            if form != PLAIN:
                runs = list(table.runs())
                sizes = tuple(characters(runs[ORDERS[form].index(part)]) for part in (0, 1))
            rows.append((form, n, *sizes, table.text(), table.sha256()))
        out = pd.DataFrame(rows, columns=["form", "n", "prefix_chars", "middle_chars", "text", "sha256"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return arrange(key.cast("string"), text)


def restored(spark: SparkSession, output: Column, form: Column) -> Column:
    """A struct column ``(text, sha256)`` with the document behind each arranged text."""
    bound_batches(spark)

    @F.pandas_udf("text string, sha256 string")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        tables = (reopened(o.encode("utf-8", "surrogatepass"), f) for o, f in zip(outputs, forms, strict=True))
        return pd.DataFrame([(t.text(), t.sha256()) for t in tables], columns=["text", "sha256"])

    return restore(output, form)


def arranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Arrange every document, rebuild it from the arranged text, and return digests of both."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    made = docs.select("doc_id", fill_in_middle(spark, F.col("doc_id"), F.col("text")).alias("made"))
    back = made.select("doc_id", "made", restored(spark, F.col("made.text"), F.col("made.form")).alias("back"))
    return back.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
        F.col("made.sha256").alias("output_sha256"), F.col("back.sha256").alias("restored_sha256"),
    )
