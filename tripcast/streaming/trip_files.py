"""Clean newly landed trip files into the warehouse silver table, exactly once.

Each landing folder holds files of one physical layout and is read as a file stream with
that layout's schema; the streams are conformed to the canonical columns and unioned,
validated with the warehouse rules, joined to the (static, broadcast) zone lookup and
written by the file sink partitioned by pickup month. Progress lives in the checkpoint:
the source remembers which file paths it has read, so a file that lands again under the
same name is not read twice, and the sink's commit log makes every micro-batch land
exactly once even when the job stops or dies mid-batch and is restarted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripcast.plans import build as B
from tripcast.sources import trips as S

TRIP_FILE_GLOB = "yellow_tripdata_*.parquet"
# By default the source forgets files a week older than the newest one: it would skip late files
# and read again those that return.
REMEMBER_FILES = "36500d"


def landed_stream(spark: SparkSession, layouts: Iterable[tuple[str, T.StructType]],
                  files_per_batch: int = 4) -> DataFrame:
    """One conformed stream over landing folders, each with its own file layout."""
    streams = [
        S.conform_layout(
            spark.readStream.schema(schema).option("pathGlobFilter", TRIP_FILE_GLOB)
            .option("maxFileAge", REMEMBER_FILES)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder),
            "trusted",
        )
        for folder, schema in layouts
    ]
    return S.union_layouts(streams)


def start_silver_stream(spark: SparkSession, layouts: Iterable[tuple[str, T.StructType]], zones: DataFrame,
                        silver_path: str, checkpoint: str, files_per_batch: int = 4,
                        available_now: bool = True) -> StreamingQuery:
    """Start the cleaner; with ``available_now`` it stops once every landed file is in."""
    silver = B.warehouse_silver(landed_stream(spark, layouts, files_per_batch), zones)
    silver = silver.withColumn(B.PICKUP_MONTH, F.trunc("tpep_pickup_datetime", "month"))
    writer = (
        silver.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", silver_path)
        .partitionBy(B.PICKUP_MONTH)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
