"""Exact dedup against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by the text's
SHA-256 digest. A batch is reduced to one candidate row per digest, which finds the
digests that are new by a sort-merge anti-join against the index; the index side is
already dealt out by digest, so only the batch moves. New rows are appended as one sorted file
per bucket; the join brings a bucket's files into one order again.
The index lives in a folder and can be opened again in any later session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.rows import read_documents, stored, text_or_empty
from tripcast.workspace import temporary_folder

INDEX_SCHEMA = "digest string, keep_id bigint"


class DigestIndex:
    """Digests of every text seen so far, with the id of the row that stays for each."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        """Open the index in ``folder``, or start it there.

        ``buckets`` is fixed for the life of an index and must be given again when it is
        reopened; it defaults to the session's number of shuffle partitions.
        """
        self.spark = spark
        self.buckets = min(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{folder}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the texts of ``digests`` (doc_id, digest) that the index does not hold yet.

        Within a batch the largest id of each text stays; a text from an earlier batch keeps
        the row chosen then. A null id only stays where a text has no other.
        """
        batch = digests.groupBy("digest").agg(F.max("doc_id").cast("bigint").alias("keep_id"))
        new = batch.join(self.rows().hint("merge"), "digest", "left_anti")
        new = stored(new, "new_digests")  # the table cannot be read and appended to in one job
        new.repartition(self.buckets, "digest").write.mode("append").format("parquet") \
            .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the lower-case hex SHA-256 of each text in UTF-8; null counts as empty."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.sha2(text_or_empty(), 256).alias("digest"))


def dedup_decisions(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to ``index`` and say for every row which row of its text stays.

    Returns doc_id, keep_id, group_size (rows of this batch with the text), kept and
    text_sha256. An empty batch gives no rows. Rows that repeat both id and text get the same
    answer; ``without_copies`` keeps one of them.
    """
    digests = stored(text_digests(docs), "digests")
    index.add(digests)
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stored(sizes.join(index.rows(), "digest"), "digest_groups")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay for their text, with all their columns.

    Of rows that repeat both id and text, one stays.
    """
    kept = dedup_decisions(docs, index).filter("kept").groupBy("doc_id", "text_sha256") \
        .agg((F.count(F.lit(1)) > 1).alias("repeated"))
    kept = stored(kept, "kept_digests")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"),
                       F.sha2(text_or_empty(), 256).alias("digest"))
    match = (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("doc_id"))
    once = rows.join(kept.filter("NOT repeated"), match, "left_semi")
    repeated = rows.join(kept.filter("repeated"), match, "left_semi").dropDuplicates(["id", "digest"])
    return once.unionByName(repeated).select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of identical documents stays: the largest id."""
    index = DigestIndex(spark, temporary_folder(spark, "digest_index"))
    return dedup_decisions(read_documents(spark, folder), index)
