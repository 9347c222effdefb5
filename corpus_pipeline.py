"""Turn a folder of raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.digest_index import DigestIndex, without_copies
from tripcast.llm.jaccard import one_of_each_group
from tripcast.llm.kneser_ney import good_documents
from tripcast.llm.packing import packed_documents, vocabulary
from tripcast.llm.rows import read_documents, stored
from tripcast.llm.substrings import with_distinct_passages
from tripcast.sources.tables import read_table
from tripcast.workspace import temporary_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones of their language."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of identical documents."""
    return without_copies(docs, DigestIndex(spark, temporary_folder(spark, "digest_index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents connected by high similarity."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document already has out of the texts."""
    return with_distinct_passages(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of every document in sequences of fixed length."""
    return packed_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents in ``folder``; each result is stored and read again."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
