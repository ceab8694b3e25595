"""Readers and writers of the lakehouse tables.

Inputs are read by path; every layer is Parquet. Trip files are read with
their own footer schema because integer and double widths differ between the
fleets and between file vintages; the cleaning step casts them to one set of
types afterwards (forcing a narrower type at read time fails in the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.schemas import (
    DATASET_SCHEMA,
    REQUEST_SCHEMA,
    SILVER_FILE_SCHEMA,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
    ZONE_POINT_SCHEMA,
    ZONE_SCHEMA,
)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone dimension with its fixed four-column schema.

    Text is kept exactly as stored: the literal ``N/A`` stays text and names
    shared by several ids stay on every id. A CSV path (``*.csv``) is read
    with a header and quoted fields; anything else as Parquet.
    """
    if path.endswith(".csv"):
        return spark.read.schema(ZONE_SCHEMA).option("header", True).option("quote", '"').csv(path)
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def read_zone_points(spark: SparkSession, path: str) -> DataFrame:
    """One representative point (latitude, longitude in degrees) per zone id."""
    return spark.read.schema(ZONE_POINT_SCHEMA).parquet(path)


def read_datasets(spark: SparkSession, path: str) -> DataFrame:
    """The (fleet, month) datasets a batch run must process."""
    return spark.read.schema(DATASET_SCHEMA).parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """A fleet's raw trips with the schema stored in the files' footers."""
    return spark.read.parquet(path)


def monthly_trip_path(root: str, fleet: str, month: str) -> str:
    """Path of one fleet's monthly trip file in a folder of ``{fleet}_tripdata_{month}.parquet`` files."""
    return f"{root.rstrip('/')}/{fleet}_tripdata_{month}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_monthly_trips(spark: SparkSession, root: str, fleet: str, months) -> DataFrame | None:
    """One fleet's monthly trip files, each read with its own footer schema, as one table with ``file_month``.

    File vintages store the same column with different integer or double
    widths; reading each file alone and unioning by name lets Spark widen the
    types instead of misreading one file with another's schema. A listed month
    without a file contributes no rows. Returns None when no file exists.
    """
    parts = [
        spark.read.parquet(path).withColumn("file_month", F.lit(month))
        for month in months
        if path_exists(spark, path := monthly_trip_path(root, fleet, month))
    ]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def late_files(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    """Fleet, month and path of the tables in a folder that hold one monthly file each (``{fleet}_file_{yyyy}_{mm}.parquet``)."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*_file_*_*.parquet")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = sorted(status.getPath().getName() for status in found or [])
    parts = [(name, *name.removesuffix(".parquet").split("_")) for name in names]
    return [(fleet, f"{year}-{month}", f"{root.rstrip('/')}/{name}") for name, fleet, _, year, month in parts]


def read_quote_requests(spark: SparkSession, path: str) -> DataFrame:
    """What-if quote requests as submitted."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A Silver or Gold table; partition columns are recovered from folder names.

    With a schema, partition columns take the schema's types (so ``month``
    stays text such as ``2024-01`` instead of being inferred).
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver trips, with ``fleet`` and ``month`` taken from the partition folders."""
    return read_layer(spark, path, SILVER_SCHEMA).select(*SILVER_SCHEMA.fieldNames())


def write_silver(df: DataFrame, path: str) -> None:
    """Replace the whole Silver table: Snappy Parquet partitioned by fleet and month.

    The rebalance hint lets adaptive execution split a large (fleet, month)
    into several writer tasks instead of funnelling it through one.
    """
    (
        df.select(*SILVER_SCHEMA.fieldNames())
        .hint("rebalance", *SILVER_PARTITIONS)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(path)
    )


def silver_partition_path(path: str, fleet: str, month: str) -> str:
    return f"{path.rstrip('/')}/fleet={fleet}/month={month}"


def write_silver_partition(df: DataFrame, path: str, fleet: str, month: str) -> None:
    """Replace one (fleet, month) partition of Silver and leave the others untouched.

    Writing to the partition folder itself replaces only its files; when the
    dataset has no clean rows the folder holds no rows afterwards.
    """
    one = df.filter((F.col("fleet") == fleet) & (F.col("month") == month))
    (
        one.select(*SILVER_FILE_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(silver_partition_path(path, fleet, month))
    )


def write_gold(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace an unpartitioned Gold table.

    By default adaptive execution sizes the output files (the rebalance hint
    splits or merges partitions to the advisory size); ``files`` forces an
    exact file count for small tables that readers want in one piece.
    """
    if files is None:
        out = df.hint("rebalance")
    elif files == 1:
        out = df.coalesce(1)
    else:
        out = df.repartition(files)
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)
