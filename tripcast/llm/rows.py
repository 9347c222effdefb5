"""Helpers that several corpus operators share: stored steps, and ranks inside hot groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.sources.tables import read_table
from tripcast.workspace import temporary_folder

RANK_ROWS = 50_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{temporary_folder(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_rank(df: DataFrame, key: str, order: list[str], largest: int) -> DataFrame:
    """Add ``rank``, from 0 in each ``key``, without bringing a hot key into one task.

    Rows are spread over slices by a hash of the ``order`` columns, numbered inside their
    slice, and moved up by the number of rows in the key's earlier slices. ``df`` must be a
    stored table, as it is read twice. ``order`` must tell rows apart for the numbers to be
    the same in every run; rows equal in all of it may swap numbers. ``largest`` is the number
    of rows of the largest key.
    """
    slices = 1 + largest // RANK_ROWS
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    inside = Window.partitionBy(key, "_slice").orderBy(*order)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(key, "_slice").count() \
        .select(key, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = cut.withColumn("_inside", F.row_number().over(inside) - 1)
    return numbered.join(offsets, [key, "_slice"]) \
        .withColumn("rank", (F.col("_before") + F.col("_inside")).cast("long")) \
        .drop("_slice", "_inside", "_before")
