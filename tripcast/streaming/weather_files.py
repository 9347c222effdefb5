"""Merge newly delivered weather documents into the hourly weather table.

Every micro-batch is merged by date, hour and borough, and the newest document's values stay. What
stays does not depend on how documents are spread over batches or in which order they come, and a
batch that is merged again after a failure changes nothing. So the table always equals one load of
all documents delivered so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripcast.operators import weather as W
from tripcast.plans.tables import overwrite_partitions, path_exists
from tripcast.sources.weather import WEATHER_DOC_SCHEMA, flatten_weather, name_documents
from tripcast.streaming.trip_files import REMEMBER_FILES

# What tells which of two documents is newer; the table keeps it for later merges.
NEWEST = ["doc_start", "file_name"]
MONTH = "weather_month"


def delivered_documents(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """A stream of the JSON documents that land in ``folder``."""
    return name_documents(
        spark.readStream.schema(WEATHER_DOC_SCHEMA).option("multiLine", True).option("maxFileAge", REMEMBER_FILES)
        .option("maxFilesPerTrigger", files_per_batch).json(folder))


def merge_documents(docs: DataFrame, path: str) -> None:
    """Merge a batch of documents into the table at ``path``; only their months are read and written.

    Documents without times add nothing. Assumes a single writer.
    """
    spark = docs.sparkSession
    hours = W.weather_hourly(flatten_weather(docs), keep=tuple(NEWEST))
    batch = W.latest_per_key(hours, NEWEST, keep=NEWEST).withColumn(MONTH, F.trunc("weather_date", "month")).checkpoint()
    if path_exists(spark, path):
        # One row per month of the batch.
        months = F.broadcast(batch.select(MONTH).distinct())
        stored = spark.read.schema(batch.schema).parquet(path).join(months, MONTH, "left_semi")
        batch = W.latest_per_key(stored.select(*batch.columns).unionByName(batch), NEWEST, keep=[*NEWEST, MONTH])
    overwrite_partitions(batch.hint("rebalance", MONTH), path, [MONTH])


def start_weather_stream(docs: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start merging the stream ``docs``; with ``available_now`` it stops once all delivered files are in."""
    writer = docs.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, _: merge_documents(batch, path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
