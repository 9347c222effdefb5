"""Raw trip files: one canonical schema, conformed at the boundary.

Monthly trip files drift in layout: names change case, integer widths differ, a
surcharge column may be absent and a congestion-zone fee may be added. Each physical
layout is read on its own (Parquet cannot merge INT64 into DOUBLE), projected onto the
canonical columns by lower-cased name and cast, and only then unioned by name.

Three flavours of conforming exist because the jobs built on them disagree on what a
missing or NaN value means:

* ``bronze``  - a column the file lacks is null, NaN stays NaN (the raw union).
* ``lean``    - an absent surcharge column (airport, congestion, improvement) is 0.0;
                NaN stays NaN.
* ``trusted`` - as ``lean`` for absent columns, and every NaN becomes null so that a
                range rule treats it as missing (Spark's ``NaN >= 0`` is true).
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.sources.tables import TRIPS, TRIPS_LEGACY, read_table, table_path

# The canonical trip columns, in order, with their Spark types.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.LongType()),
    ("dolocationid", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("source_file", T.StringType()),
]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])
TRIP_COLUMN_NAMES = [n for n, _ in TRIP_COLUMNS]
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]
# Surcharge columns that newer deliveries added; older files that lack them owe nothing.
SURCHARGES_DEFAULT_ZERO = ("airport_fee", "congestion_surcharge", "improvement_surcharge")
# A fee that only some deliveries carry and that no job uses.
CONGESTION_ZONE_FEE = "cbd_congestion_fee"

PROFILES = ("bronze", "lean", "trusted")

# Delivered trip files are named yellow_tripdata_YYYY-MM.parquet.
TRIP_FILE_GLOB = "yellow_tripdata_????-??.parquet"
FOOTERS_AT_ONCE = 8
TRIP_FILE_PATTERN = r"^yellow_tripdata_(\d{4})-(\d{2})\.parquet$"


def conform_layout(raw: DataFrame, profile: str = "trusted", keep_extra: Iterable[str] = ()) -> DataFrame:
    """Project one physical layout onto the canonical trip columns.

    Columns are matched by lower-cased name and cast to the canonical type. ``keep_extra``
    names further lower-cased columns to carry along (null when the layout lacks them).
    """
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    by_lower = {c.lower(): c for c in raw.columns}
    out: list[Column] = []
    for name, dtype in TRIP_COLUMNS:
        if name in by_lower:
            c = F.col(f"`{by_lower[name]}`").cast(dtype)
            if profile == "trusted" and isinstance(dtype, T.DoubleType):
                c = F.nanvl(c, F.lit(None).cast(dtype))
        elif profile != "bronze" and name in SURCHARGES_DEFAULT_ZERO:
            c = F.lit(0.0).cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        out.append(c.alias(name))
    for extra in keep_extra:
        src = by_lower.get(extra.lower())
        c = F.col(f"`{src}`").cast(T.DoubleType()) if src else F.lit(None).cast(T.DoubleType())
        out.append(c.alias(extra.lower()))
    return raw.select(*out)


def union_layouts(frames: Iterable[DataFrame]) -> DataFrame:
    """Union conformed layouts by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def delivered_trips(spark: SparkSession, folder: str, profile: str = "trusted", keep_extra: Iterable[str] = ()) -> DataFrame:
    """All monthly trip files in ``folder`` as delivered, whatever their layouts.

    Spark reads the files' footers in tasks, a few files at a time; files with the same columns and
    types are then read together, so the plan grows with the layouts and not with the months. The
    files name themselves: ``source_file`` is the name of the file that a trip was read from. Other
    files in the folder are passed over; a folder without trip files gives no trips.
    """
    files = spark.read.schema(TRIP_SCHEMA).option("pathGlobFilter", TRIP_FILE_GLOB).parquet(folder).inputFiles()
    paths = sorted(map(unquote, files))
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = pool.map(lambda path: spark.read.parquet(path).schema, paths)
    layouts: dict[str, list[str]] = {}
    for path, schema in zip(paths, schemas):
        layouts.setdefault(schema.simpleString(), []).append(path)
    if not layouts:
        return conform_layout(spark.createDataFrame([], TRIP_SCHEMA), profile, keep_extra)
    named = F.try_url_decode(F.col("_metadata.file_name")).alias("source_file")
    return union_layouts(conform_layout(spark.read.parquet(*files).select("*", named), profile, keep_extra) for files in layouts.values())


def landed_trips(spark: SparkSession, folder: str, profile: str = "trusted",
                 keep_extra: Iterable[str] = ()) -> DataFrame:
    """All landed trips of a table folder: the current and the legacy file layouts.

    Either table may also be a folder of monthly files as delivered, which have no ``source_file``.
    """
    def conformed(name: str) -> DataFrame:
        raw = read_table(spark, folder, name)
        if "source_file" in map(str.lower, raw.columns):
            return conform_layout(raw, profile, keep_extra)
        return delivered_trips(spark, table_path(folder, name), profile, keep_extra)

    return union_layouts(map(conformed, (TRIPS, TRIPS_LEGACY)))


def file_month(source_file: Column | str = "source_file") -> Column:
    """First day of the YYYY-MM month named in a delivered trip file's name (else null)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    label = F.regexp_extract(c, r"yellow_tripdata_(\d{4}-\d{2})", 1)
    return F.when(label != "", F.try_to_date(F.concat(label, F.lit("-01")), "yyyy-MM-dd"))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_seconds``: whole wall-clock seconds from pickup to drop-off."""
    return trips.withColumn(
        "trip_duration_seconds",
        F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")),
    )


def with_file_month(trips: DataFrame, name: str = "snapshot_month") -> DataFrame:
    """Stamp each trip with the month of the file it came in, whatever its pickup date."""
    return trips.withColumn(name, file_month("source_file"))


def select_trip_files(trips: DataFrame, years: Iterable[int]) -> DataFrame:
    """Keep the rows of trip files whose name carries one of ``years``.

    The prefix test is pushed to the Parquet scan; the full-name pattern then rejects
    anything that only looks like a trip file.
    """
    years = sorted(set(int(y) for y in years))
    if not years:
        return trips.limit(0)
    prefix = reduce(
        lambda a, b: a | b,
        (F.col("source_file").startswith(f"yellow_tripdata_{y}-") for y in years),
    )
    return trips.filter(prefix & F.col("source_file").rlike(TRIP_FILE_PATTERN))


def rows_per_file(trips: DataFrame, years: Iterable[int]) -> DataFrame:
    """Rows read per selected trip file, with the month its name carries."""
    return (
        select_trip_files(trips, years)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("source_file", file_month("source_file").alias("file_month"), "row_count")
    )
