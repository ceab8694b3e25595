"""Structured Streaming jobs over a folder of arriving yellow trip files.

Files are picked up in arrival order, at most ``max_files`` per
micro-batch, and always whole. Every job keeps a checkpoint, so a restart
resumes after the last committed batch: no file is read twice and no row is
written twice. The same file sent again under a new name is a new file and
is ingested again, except by the de-duplicating job.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.config import DEFAULT_RULES, CleaningRules
from tripflow.functions.columns import event_time, per_km, wall_clock
from tripflow.operators.cleaning import FLEET_TIME_COLUMNS, is_valid, normalize_fleet, trip_duration, valid_flag
from tripflow.operators.features import calendar_features, fleet_indicator
from tripflow.operators.models import score_trips
from tripflow.sources.schemas import YELLOW_SCHEMA
from tripflow.sources.tables import path_exists

DEFAULT_TRIGGER = "30 seconds"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FEATURE_COLUMNS = (
    "fleet",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "duration_min",
    "hour",
    "day_of_week",
    "month_num",
    "is_weekend",
    "fleet_int",
    "pickup_datetime",
)


def stream_source(spark: SparkSession, path: str, schema=YELLOW_SCHEMA, max_files: int = 1000) -> DataFrame:
    """Watch a folder of Parquet trip files with a fixed schema.

    ``arrival_file`` is each row's file name and ``arrived_at`` the file's time.
    A micro-batch costs the same few jobs for one file as for many, so a backlog
    is taken in large ones.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
        .withColumns({"arrival_file": F.col("_metadata.file_name"), "arrived_at": F.col("_metadata.file_modification_time")})
    )


def cleaned_stream(stream: DataFrame, fleet: str = "yellow", rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Normalise the fleet's times, add ``duration_min`` and keep rows that pass the nine rules."""
    return trip_duration(normalize_fleet(stream, fleet)).filter(is_valid(rules))


def stream_features(stream: DataFrame, fleet: str = "yellow", rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean rows with calendar features, the fleet flag and ``ingested_at``; no zone names, no ratios."""
    clean = fleet_indicator(calendar_features(cleaned_stream(stream, fleet, rules)))
    return clean.select(*FEATURE_COLUMNS, F.current_timestamp().alias("ingested_at"))


def _trigger(writer, available_now: bool, trigger: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)


def start_feature_sink(
    features: DataFrame, path: str, checkpoint: str, available_now: bool = False, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append features as Parquet partitioned by ``hour``, every ``trigger`` or until caught up."""
    writer = (
        features.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("hour")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, trigger).start()


def fare_check(features: DataFrame, fare_model: Transformer, error_limit: float) -> DataFrame:
    """Each trip's fare beside the expected one; ``suspicious`` if they differ by more than ``error_limit``.

    Works on a stream and on a table alike; the model is only applied.
    """
    scored = score_trips(features, fare_model)
    return scored.select(
        "PULocationID", "DOLocationID", "pickup_datetime", "trip_distance", "fare_amount", "pred_fare",
        F.lit(float(error_limit)).alias("error_limit"),
        (F.abs(F.col("fare_amount") - F.col("pred_fare")) > F.lit(float(error_limit))).alias("suspicious"),
    )


def start_fare_check(
    features: DataFrame,
    fare_model: Transformer,
    error_limit: float,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append the fare check of arriving trips to a table; a restart goes on after the last committed batch."""
    checked = fare_check(features, fare_model, error_limit)
    writer = checked.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger).start()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB on local disk instead of the JVM heap.

    Commits write a changelog of the batch's changes rather than a full
    snapshot of the store each time. Applies to queries started afterwards;
    a query keeps the provider it was first started with, as recorded in its
    checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def start_dedup_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fleet: str = "yellow",
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Like the feature stream, but a source row seen before (all source columns equal) adds nothing.

    The state is a streaming aggregation keyed by the source columns that
    records the first and last micro-batch time each row was seen. Unlike
    plain streaming de-duplication it combines rows on the map side before
    the shuffle, so a row copied millions of times costs one shuffled row
    per task. A row is new in a micro-batch exactly when both times equal
    that batch's time; replayed batches keep their time, so each batch's
    output is written under its batch id and replaced on replay. Exact
    de-duplication admits no watermark: the state keeps every distinct
    valid row and is partitioned across tasks.
    """
    pickup, dropoff = FLEET_TIME_COLUMNS[fleet]
    renamed = {pickup: "pickup_datetime", dropoff: "dropoff_datetime"}
    source_cols = [renamed.get(c, c) for c in stream.columns if c not in ("arrival_file", "arrived_at")]
    groups = (
        cleaned_stream(stream, fleet, rules)
        .withColumn("_seen_at", F.current_timestamp())
        .groupBy(*source_cols)
        .agg(F.min("_seen_at").alias("_first_seen"), F.max("_seen_at").alias("_last_seen"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("_first_seen") == F.col("_last_seen")).withColumn("fleet", F.lit(fleet))
        out = fleet_indicator(calendar_features(trip_duration(fresh))).select(*FEATURE_COLUMNS)
        # Group rows by hour folder before writing, so each folder gets few files
        # instead of one per state partition; adaptive execution splits a hot hour.
        out.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(
            f"{path}/batch_id={batch_id}"
        )

    writer = groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, trigger).start()


def start_running_aggregate(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    having=None,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
    publish=None,
) -> StreamingQuery:
    """Maintain a streaming aggregate and rewrite its full current result after each micro-batch.

    Running totals live in the state store and resume from the checkpoint;
    ``having`` filters the published rows without dropping state, so a
    group below a threshold can still reach it with later files; ``publish``
    transforms the (small) current result before it is written, for values
    that need the whole result, such as shares.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if having is None else batch.filter(having)
        if publish is not None:
            out = publish(out)
        out.write.mode("overwrite").parquet(path)

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, trigger).start()


def hourly_kpi_aggregate(features: DataFrame) -> DataFrame:
    """Running hourly KPIs of the cleaned stream: the batch ``hourly_kpis`` as state."""
    return features.groupBy("fleet", "hour").agg(
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("trip_distance").alias("avg_distance_miles"),
        F.avg(per_km("fare_amount", "trip_distance")).alias("avg_usd_per_km"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def zone_hour_pickups_aggregate(features: DataFrame) -> DataFrame:
    """Running clean pickups per pickup zone and hour of the cleaned stream."""
    return features.groupBy("PULocationID", "hour").agg(F.count(F.lit(1)).alias("pickups"))


def with_hour_share(counts: DataFrame) -> DataFrame:
    """Add each zone's share of its hour's pickups to a (small) table of per-zone, per-hour counts."""
    return counts.withColumn("hour_share", F.col("pickups") / F.sum("pickups").over(Window.partitionBy("hour")))


def route_stats_aggregate(features: DataFrame) -> DataFrame:
    """Running route statistics of the cleaned stream."""
    return features.groupBy("PULocationID", "DOLocationID").agg(
        F.avg("trip_distance").alias("dist_media_miles"),
        F.avg("fare_amount").alias("fare_media"),
        F.avg("duration_min").alias("duration_media_min"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def start_file_audit(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fleet: str = "yellow",
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Per arriving file, rows read and rows passing cleaning.

    A file never spans micro-batches, so each batch's counts are final:
    they are written under the batch id (replaced on replay) and no
    streaming state is needed.
    """
    flagged = trip_duration(normalize_fleet(stream, fleet)).withColumn("_valid", valid_flag(rules))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("arrival_file").agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if("_valid").alias("rows_valid")
        )
        counts.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = flagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, trigger).start()


def newest_before(trips: DataFrame, seen: str | None, files_back: int) -> DataFrame:
    """Per file of a micro-batch, its own newest pickup and the newest one before it.

    Before it are the files that arrived at least ``files_back`` places earlier,
    and the earlier micro-batches, whose newest pickup is ``seen``.
    """
    files = trips.groupBy("arrival_file").agg(F.min("arrived_at").alias("arrived_at"), F.max("pickup_datetime").alias("newest_in_file"))
    # One row per file, so a single ordered window is enough.
    earlier = Window.orderBy("arrived_at", "arrival_file").rowsBetween(Window.unboundedPreceding, -files_back)
    newest = F.greatest(F.max("newest_in_file").over(earlier), F.lit(seen).cast("timestamp_ntz"))
    return files.select("arrival_file", "newest_in_file", newest.alias("newest_seen_before"))


WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, PULocationID int, pickups bigint"


def start_zone_pickup_windows(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    window: str = "15 minutes",
    lateness: str = "1 hour",
    fleet: str = "yellow",
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Clean pickups per zone in tumbling event-time windows, each written once it closes.

    A window closes when a trip is picked up ``lateness`` after its end. Files
    count in the order of their arrival, also within a micro-batch: trips for a
    window that had closed before the previous file, or that an earlier
    micro-batch has written, are left out. The windows
    still open are kept beside the result, in a folder that readers of ``path``
    skip; a replayed micro-batch starts from those of the one before it.
    """
    clean = cleaned_stream(stream, fleet, rules).withColumn("_event_time", event_time("pickup_datetime"))
    spark = stream.sparkSession
    allowed = F.expr(f"INTERVAL '{lateness}'")

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = f"{WINDOW_SCHEMA}, newest timestamp_ntz"
        still_open = spark.read.schema(stored).parquet(f"{path}/_open/{batch_id - 1}") if batch_id else spark.createDataFrame([], stored)
        seen = still_open.agg(F.max("newest").cast("string")).first()[0]
        files = newest_before(batch, seen, files_back=2)
        newest = F.greatest(*[F.lit(t).cast("timestamp_ntz") for t in (seen, files.agg(F.max("newest_in_file").cast("string")).first()[0])])
        counts = (
            batch.join(F.broadcast(files), "arrival_file")
            .withColumn("w", F.window("_event_time", window))
            .select(wall_clock(F.col("w.start")).alias("window_start"), wall_clock(F.col("w.end")).alias("window_end"), "PULocationID", "newest_seen_before")
            .filter(F.col("newest_seen_before").isNull() | (F.col("window_end") > F.col("newest_seen_before") - allowed))
            .groupBy("window_start", "window_end", "PULocationID")
            .agg(F.count(F.lit(1)).alias("pickups"))
        )
        keys = ("window_start", "window_end", "PULocationID")
        counts = counts.unionByName(still_open.drop("newest")).groupBy(*keys).agg(F.sum("pickups").alias("pickups")).persist()
        try:
            closed = F.col("window_end") <= newest - allowed
            counts.filter(~closed).withColumn("newest", newest).write.mode("overwrite").parquet(f"{path}/_open/{batch_id}")
            counts.filter(closed).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            counts.unpersist()

    writer = clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, trigger).start()


LATE_REPORT_SCHEMA = (
    "arrival_file string, clean_trips bigint, late_trips bigint, max_lateness_min double, "
    "newest_seen_before timestamp_ntz, newest_in_file timestamp_ntz, batch_id bigint"
)


def start_late_arrival_report(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    allowance_min: float = 60.0,
    fleet: str = "yellow",
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Per arriving file, clean trips picked up more than ``allowance_min`` before the newest trip of earlier files.

    Files of one micro-batch count in the order of their arrival. The newest
    pickup of earlier batches is read back from the report itself (the maximum
    of ``newest_in_file``), so the report is its own state: a replayed batch
    recomputes the same rows and replaces them.
    """
    clean = cleaned_stream(stream, fleet, rules)
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if path_exists(spark, path):
            prev = spark.read.schema(LATE_REPORT_SCHEMA).parquet(path).filter(F.col("batch_id") < batch_id)
            seen = prev.agg(F.max("newest_in_file").cast("string")).first()[0]
        lateness = (F.unix_timestamp("newest_seen_before") - F.unix_timestamp("pickup_datetime")) / 60.0
        report = batch.join(F.broadcast(newest_before(batch, seen, files_back=1)), "arrival_file").groupBy("arrival_file").agg(
            F.count(F.lit(1)).alias("clean_trips"),
            F.count_if(lateness > allowance_min).alias("late_trips"),
            F.max(F.when(lateness > allowance_min, lateness)).alias("max_lateness_min"),
            F.first("newest_seen_before").alias("newest_seen_before"),
            F.first("newest_in_file").alias("newest_in_file"),
        )
        report.select(
            "arrival_file",
            "clean_trips",
            "late_trips",
            "max_lateness_min",
            "newest_seen_before",
            "newest_in_file",
        ).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, trigger).start()
