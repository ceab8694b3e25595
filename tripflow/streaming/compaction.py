"""Merge the many small files that a running stream leaves in its hourly partitions.

The stream appends to ``<table>/arrived`` and keeps its own log of the files
there, so those stay untouched and the stream can go on at any time. Each
compaction writes a new version, ``<table>/merged/<number>``: all trips in few
files per hour, then the list of the arrived files that they come from. The
list is written last. A compaction that breaks off leaves a version without
one, which readers skip. The table is the newest complete version together
with the files that have arrived since. Older versions and merged files can be
deleted by whoever owns the storage; nothing reads them, except that a running
query may still be reading the version before.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.tables import path_exists

STREAMED_SCHEMA = (
    "fleet string, PULocationID int, DOLocationID int, trip_distance double, fare_amount double, duration_min double, "
    "hour int, day_of_week int, month_num int, is_weekend int, fleet_int int, pickup_datetime timestamp_ntz, ingested_at timestamp"
)
LARGEST_FILE = 128 * 1024 * 1024


@dataclass(frozen=True)
class Compaction:
    """Number of data files of the table before and after."""

    files_before: int
    files_after: int


def arrived_path(table: str) -> str:
    """Where the stream writes."""
    return f"{table}/arrived"


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all versions, complete or not, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/merged")
    if not path_exists(spark, str(folder)):
        return []
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(status.getPath().getName()) for status in files.listStatus(folder))


def _parts(spark: SparkSession, table: str) -> tuple[list[DataFrame], list[str], list[str]]:
    """The tables that make up the current one, the arrived files already merged, and those not yet merged."""
    complete = [n for n in _versions(spark, table) if path_exists(spark, f"{table}/merged/{n}/files/_SUCCESS")]
    reader = spark.read.schema(STREAMED_SCHEMA)
    parts, merged = [], []
    if complete:
        newest = f"{table}/merged/{complete[-1]}"
        parts.append(reader.parquet(f"{newest}/trips"))
        merged = [row["file"] for row in spark.read.parquet(f"{newest}/files").collect()]
    arrived = arrived_path(table)
    present = [unquote(f) for f in reader.parquet(arrived).inputFiles()] if path_exists(spark, arrived) else []
    new = sorted(set(present) - set(merged))
    if new:
        parts.append(spark.read.schema(STREAMED_SCHEMA).option("basePath", arrived).parquet(*new))
    return parts, merged, new


def read_streamed(spark: SparkSession, table: str) -> DataFrame:
    """All trips that the stream has written, whether merged or not, each once."""
    parts, _, _ = _parts(spark, table)
    columns = [field.split()[0] for field in STREAMED_SCHEMA.split(", ")]
    return reduce(DataFrame.unionByName, parts).select(*columns) if parts else spark.createDataFrame([], STREAMED_SCHEMA)


def compact(spark: SparkSession, table: str, largest_file: int = LARGEST_FILE) -> Compaction:
    """Bring every hour of the table into one file, or into as many as ``largest_file`` bytes each require.

    Without newly arrived files nothing is written. One compaction of a table
    may run at a time; the stream may run meanwhile.
    """
    parts, merged, new = _parts(spark, table)
    before = sum(len(part.inputFiles()) for part in parts)
    if not new:
        return Compaction(before, before)
    files = [p.groupBy("hour", "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("n")) for p in parts]
    hours = (
        reduce(DataFrame.unionByName, files)
        .groupBy("hour")
        .agg(F.ceil(F.sum("file_size") / largest_file).alias("slices"), F.sum("n").alias("n"))
        .collect()  # 24 rows
    )
    slices = F.create_map(*[F.lit(x) for row in hours for x in (row["hour"], row["slices"])])
    most_rows = max(-(-row["n"] // row["slices"]) for row in hours)
    version = f"{table}/merged/{max(_versions(spark, table), default=0) + 1}"
    (
        reduce(DataFrame.unionByName, parts)
        .withColumn("slice", F.monotonically_increasing_id() % slices[F.col("hour")])
        .repartition("hour", "slice")
        .drop("slice")
        .write.option("maxRecordsPerFile", most_rows + most_rows // 10 + 1)  # where two slices of an hour meet in one task
        .partitionBy("hour")
        .parquet(f"{version}/trips")
    )
    spark.createDataFrame([(f,) for f in [*merged, *new]], "file string").coalesce(1).write.parquet(f"{version}/files")
    return Compaction(before, len(spark.read.parquet(f"{version}/trips").inputFiles()))
