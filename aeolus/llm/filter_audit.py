"""How quality filters act on each other: what each removes, in every order of them.

Documents stream through in micro-batches until all files are read. Which filters a
text fails follows from the text alone, but for one: a copy fails if a document with a
smaller id has the same text, and that one may come later. So the smallest id of each
text so far is kept as state, with what it was counted as. When a smaller id arrives,
the earlier count is taken back and entered anew as a copy. The stream only writes
changes of counters, a few rows for each micro-batch; their sums are the same however
the files were split, and after a restart from the checkpoint.

The state is a table below the workspace with one folder for each micro-batch, keyed by
digests of the texts. A retried micro-batch replaces its own folders.
"""

from __future__ import annotations

import json
import math
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.session import new_workspace

#: Micro-batches in which one run reads a table, whatever its size.
MICRO_BATCHES = 4
COPIES = "E"
NO_ID = (1 << 63) - 1
COUNTER = ["part", "mask", "good", "toxic"]
COUNTER_SCHEMA = "part string, mask int, good boolean, toxic boolean, n long"
STATE_SCHEMA = f"digest binary, {COUNTER_SCHEMA}, lowest struct<id: long, n: long>, batch_id long"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at nothing else. Null counts as empty.

    A: under 200 words. B: under half of the words are different ones. C: over 2 %
    capital letters A to Z. D: holds a character that prose rarely has.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, _LETTERS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_mask(filters: dict[str, Column]) -> Column:
    """Bit k is set if the k-th filter fails."""
    return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))


def lowest_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of equal text, part and labels as one: their number, the smallest id and how many have it."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # Counting each id first spreads the rows of a very common text.
    by_id = marked.groupBy("digest", *COUNTER, "doc_id").agg(F.count("*").alias("n"))
    lowest = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), "n")
    return by_id.groupBy("digest", *COUNTER).agg(F.sum("n").alias("n"), F.min(lowest).alias("lowest"))


def counter_changes(state: DataFrame, batch_id: int, copy_bit: int) -> DataFrame:
    """What a micro-batch changes, given its own rows of the state and all earlier ones."""
    text = Window.partitionBy("digest")
    new = F.col("batch_id") == batch_id
    known = state.select(
        "*", F.min("lowest.id").over(text).alias("after"), F.min(F.when(~new, F.col("lowest.id"))).over(text).alias("before")
    )
    first = F.when(F.col("lowest.id") == F.col("after"), F.col("lowest.n")).otherwise(0)
    overtaken = (F.col("lowest.id") == F.col("before")) & (F.col("after") < F.col("before"))
    original = F.when(new, first).when(overtaken, -F.col("lowest.n")).otherwise(0)
    copies = F.when(new, F.col("n") - first).when(overtaken, F.col("lowest.n")).otherwise(0)
    both = F.array(
        F.struct("mask", original.alias("n")), F.struct(F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), copies.alias("n"))
    )
    changes = known.select("part", "good", "toxic", F.explode(both).alias("c")).select("part", "good", "toxic", "c.*")
    return changes.where("n != 0").groupBy(*COUNTER).agg(F.sum("n").alias("n"))


def stream_counters(docs: DataFrame, labels: DataFrame, workspace: str, part: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """Run a stream of documents to its end and return ``(part, mask, good, toxic, n)``.

    ``mask`` has a bit for each text filter and the next one for copies. Null parts count
    as the empty string, and rows without a label as neither good nor toxic. Of equal
    texts with one smallest id none is a copy of the other. Rows without an id count as
    having the greatest. Calling it again with the same ``workspace`` resumes from its
    checkpoint and adds only new files.
    """
    spark = docs.sparkSession
    filters = text_filters(F.col(text))
    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        failed_mask(filters).alias("mask"),
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        lowest_ids(batch, labels).write.mode("overwrite").parquet(f"{workspace}/state/batch_id={batch_id}")
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{workspace}/state").where(F.col("batch_id") <= batch_id)
        changes = counter_changes(state, batch_id, 1 << len(filters))
        changes.write.mode("overwrite").parquet(f"{workspace}/changes/batch_id={batch_id}")

    query = rows.writeStream.option("checkpointLocation", f"{workspace}/checkpoint").trigger(availableNow=True)
    query.foreachBatch(count).start().awaitTermination()
    written = spark.read.schema(COUNTER_SCHEMA).parquet(f"{workspace}/changes")
    return written.groupBy(*COUNTER).agg(F.sum("n").alias("n"))


def filter_interactions(counters: DataFrame, filters: str) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter does there.

    ``filters`` names the bits of ``mask``, lowest first. Columns count documents of the
    part: ``kept`` after the step, ``removed`` by it, ``redundant`` ones that fail the
    filter but went earlier, ``unique_fails`` that fail no other filter, and of those
    removed the good and the toxic ones. ``shapley`` is the filter's ``removed`` summed
    over all orders. Parts have all rows, also where every count is 0.
    """
    bit = {name: 1 << k for k, name in enumerate(filters)}
    steps = [
        {"filter_order": "".join(order), "step": k + 1, "own": bit[name], "earlier": sum(bit[e] for e in order[:k])}
        for order in permutations(filters)
        for k, name in enumerate(order)
    ]
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")
    n, good, toxic = (F.sum(F.when(c, F.col("n")).otherwise(0)) for c in (F.lit(True), F.col("good"), F.col("toxic")))
    masks = counters.groupBy("part", "mask").agg(n.alias("n"), good.alias("good"), toxic.alias("toxic"))
    rows = masks.select("*", F.explode(every).alias("s")).select(*masks.columns, "s.*")
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    counted = rows.groupBy("part", "filter_order", "step", "own").agg(
        total("n", ~fails & ~gone).alias("kept"),
        total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"),
        total("n", F.col("mask") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit the filters on the documents of every source."""
    stored = spark.read.parquet(f"{root}/documents.parquet")
    files = math.ceil(len(stored.inputFiles()) / MICRO_BATCHES)
    # A pattern matches the table both as one file and as a folder of part files.
    docs = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(files, 1)).parquet(f"{root}/documents.parque[t]")
    counters = stream_counters(docs, spark.read.parquet(f"{root}/labels.parquet"), new_workspace(spark, "filter_audit"))
    return filter_interactions(counters, "".join([*text_filters(F.lit("")), COPIES]))
