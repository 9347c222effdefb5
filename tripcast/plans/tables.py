"""Writing and publishing tables: save modes, month partitions, keep-last merges.

Tables are Parquet folders in a shared location. Month-partitioned tables are replaced
one partition at a time with dynamic partition overwrite, so a job that touches one
month rewrites only that month. Writes assume a single writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SAVE_MODES = ("create", "replace", "append")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the table's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def save_table(df: DataFrame, path: str, mode: str = "create", partition_by: list[str] | None = None,
               files: int | None = None, range_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table.

    ``create`` fails (and changes nothing) when the table exists, ``replace`` swaps the
    whole table, ``append`` adds rows. ``files`` fixes the number of output files. With
    ``range_by``, each file holds a range of these columns, so that the statistics in the files let
    a reader skip what it does not need; later columns split rows that share the first. Rows are not
    sorted within a file, so a task streams its file, however large, and holds little in memory.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    spark_mode = {"create": "errorifexists", "replace": "overwrite", "append": "append"}[mode]
    out = df
    if range_by:
        out = df.repartitionByRange(*([files] if files else []), *range_by)
    elif files:
        out = df.repartition(files)
    writer = out.write.mode(spark_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they were."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def clear_partitions(spark: SparkSession, path: str, column: str, values: list) -> None:
    """Leave no rows in the partitions of ``values``, which an overwrite by partition cannot do."""
    empty = spark.createDataFrame([], spark.read.parquet(path).drop(column).schema)
    for value in values:
        save_table(empty, f"{path}/{column}={value}", mode="replace")


def publish(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the table stored at ``path`` under ``name`` and return it."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    if spark.catalog.listColumns(name) and any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE `{name}`")
    return spark.table(name)


def stored_months(spark: SparkSession, path: str, column: str = "snapshot_month") -> DataFrame:
    """Distinct partition months already stored at ``path`` (empty when no table yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{column} date")
    return spark.read.parquet(path).select(column).distinct()


def append_new_months(spark: SparkSession, batch: DataFrame, path: str,
                      column: str = "snapshot_month") -> bool:
    """Append ``batch`` by month partition unless any of its months is already stored.

    The overlap test is a semi-join of the batch's months against the stored months;
    only its yes/no answer reaches the driver. Returns True when the batch was written.
    An empty batch writes nothing.
    """
    months = batch.select(column).distinct()
    if months.limit(1).count() == 0:
        return False
    overlap = months.join(stored_months(spark, path, column), column, "left_semi")
    if overlap.limit(1).count() > 0:
        return False
    batch.write.mode("append").partitionBy(column).parquet(path)
    return True


def pending_months(requested: DataFrame, stored: DataFrame, force: bool = False,
                   column: str = "snapshot_month") -> DataFrame:
    """Requested months not yet stored (all of them when forced)."""
    if force:
        return requested.select(column)
    return requested.select(column).join(stored.select(column), column, "left_anti")


def month_range(spark: SparkSession, first: str, last: str, column: str = "snapshot_month") -> DataFrame:
    """First days of the months ``first`` to ``last`` ('YYYY-MM'), inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("interval 1 month")
    )).alias(column))


def upsert_keep_last(spark: SparkSession, batch: DataFrame, path: str, key: list[str], date: str) -> None:
    """Merge ``batch`` into the keyed table at ``path``; the batch's row wins a key.

    Within the batch, repeated keys keep any one row. The table is partitioned by the month of
    ``date``, a column of the key, and only the batch's months are read and written. Spark
    stages them beside the table and moves them in once all are complete, so a failed merge
    leaves the table as it was. Assumes a single writer.
    """
    month = f"{date}_month"
    merged = incoming = batch.dropDuplicates(key).withColumn(month, F.trunc(date, "month"))
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        months = incoming.select(F.col(month).alias("_month")).distinct()
        kept = stored.join(F.broadcast(months), F.col(month).eqNullSafe(F.col("_month")), "left_semi") \
            .join(incoming.select(*key), key, "left_anti")
        merged = kept.select(*incoming.columns).unionByName(incoming)
    overwrite_partitions(merged.hint("rebalance", month), path, [month])


def store_weather(spark: SparkSession, hourly: DataFrame, path: str, mode: str, force: bool = False) -> bool:
    """Store flattened hourly weather the way deliveries arrive.

    ``bulk`` keeps an existing store unless ``force``; ``monthly`` always appends and
    ignores ``force``. Returns True when rows were written.
    """
    if mode == "bulk":
        if path_exists(spark, path) and not force:
            return False
        hourly.write.mode("overwrite").parquet(path)
        return True
    if mode == "monthly":
        hourly.write.mode("append").parquet(path)
        return True
    raise ValueError(f"unknown weather mode {mode!r}; expected 'bulk' or 'monthly'")


def read_or_fail(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no table stored at {path}") from exc
