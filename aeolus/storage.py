"""Tables on Parquet: partitioned writes, touched-partition upserts, appends.

A table is a folder of Parquet files partitioned by a date column.  An upsert
reads only the partitions the batch touches (a semi-join on the partition
column, which dynamic partition pruning turns into a directory filter),
merges them with the batch, stages the result and then overwrites just those
partitions.  A retried upsert recomputes the same partitions from the same
inputs, so retries are idempotent.  Tables have a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from aeolus.operators.upsert import merge_last_write
from aeolus.session import remove_own_folder

PARTITION_COLUMN = "part_date"


def with_partition_date(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(time_col)))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def _clustered(df: DataFrame, time_col: str, sort: Sequence[str]) -> DataFrame:
    """Range-partition by (date, sort columns) so each task writes a contiguous
    key range: few files per date, and a hot location or a busy day is split
    across tasks by the sampled range bounds instead of landing in one task."""
    cols = [PARTITION_COLUMN, *(sort or [time_col])]
    return with_partition_date(df, time_col).repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_table(df: DataFrame, path: str, time_col: str, sort: Sequence[str] = ()) -> None:
    """Replace the partitions present in ``df`` (dynamic overwrite)."""
    out = _clustered(df, time_col, sort)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """The table at ``path``. One that has no rows yet can be read with its schema only."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path).select(*columns)


def upsert_table(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time_col: str,
    batch_order: Sequence[Column | str] = (),
    staging_root: str | None = None,
    sort: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, rewriting touched partitions only.

    Returns the table as stored afterwards.
    """
    batch = batch.where(F.col(time_col).isNotNull())
    if table_exists(spark, path):
        existing = read_touched(spark, path, batch, time_col, batch.select(*columns).schema).select(*columns)
    else:
        existing = spark.createDataFrame([], batch.select(*columns).schema)
    merged = merge_last_write(existing, batch, keys, columns, batch_order)
    staging = f"{staging_root or path + '_staging'}/{uuid.uuid4().hex}"
    with_partition_date(merged, time_col).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(staging)
    write_table(read_table(spark, staging, columns, merged.schema), path, time_col, sort)
    remove_own_folder(spark, staging)
    return read_table(spark, path, columns, merged.schema)


def touched_dates(batch: DataFrame, time_col: str) -> list[date]:
    """The dates of a batch: a short list, one value for each day."""
    days = with_partition_date(batch, time_col).select(PARTITION_COLUMN).distinct().collect()
    return [r[0] for r in days if r[0] is not None]


def read_touched(spark: SparkSession, path: str, batch: DataFrame, time_col: str, schema: StructType) -> DataFrame:
    """The stored partitions that ``batch`` touches.

    The dates are a literal partition filter, so the scan lists and reads only
    those date folders.
    """
    stored = spark.read.schema(StructType([*schema, StructField(PARTITION_COLUMN, DateType())])).parquet(path)
    return stored.where(F.col(PARTITION_COLUMN).isin(touched_dates(batch, time_col)))


def upsert_over(
    stored: DataFrame,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time_col: str,
    batch_order: Sequence[Column | str] = (),
    sort: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` into ``stored``, writing only the touched dates to ``path``.

    Returns the whole table: the dates just written, and all others as ``stored``
    has them.  ``stored`` holds each key once.
    """
    dates = touched_dates(batch, time_col)
    if not dates:
        return stored.select(*columns)
    touched = F.to_date(F.col(time_col)).isin(dates)
    merged = merge_last_write(stored.where(touched), batch.where(F.col(time_col).isNotNull()), keys, columns, batch_order)
    write_table(merged, path, time_col, sort)
    return read_table(stored.sparkSession, path, columns).unionByName(stored.where(~touched).select(*columns))


def append_table(df: DataFrame, path: str, time_col: str) -> None:
    (
        _clustered(df, time_col, ())
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
