"""Run one named query or job from the command line.

    python -m tripflow bronze_to_silver /data/trips
    python -m tripflow route_whatif_quotes /data/trips --output /data/out/quotes
    python -m tripflow hourly_kpis /data/trips --show 48
    python -m tripflow feature_stream /landing/yellow --output /gold/streaming --checkpoint /checkpoints/streaming

On a cluster, ship the package with ``spark-submit --py-files tripflow.zip``
and submit this file with the same arguments.

The session comes from the submitting environment; ``spark.checkpoint.dir``
must name the shared folder the layers are written under.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripflow.plans import queries
from tripflow.streaming import jobs
from tripflow.workspace import SHARED_ROOT

FEATURE_STREAM = "feature_stream"


def available() -> dict:
    """Query name -> function, for every public query of ``tripflow.plans.queries``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    names = available()
    parser = argparse.ArgumentParser(prog="tripflow", description="Run a tripflow query over a folder of input tables.")
    parser.add_argument("query", choices=sorted([*names, FEATURE_STREAM]))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs; for the stream, the folder where trip files arrive")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it; the stream appends)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--lakehouse", help="folder whose layers and models later runs read again")
    parser.add_argument("--checkpoint", help="folder in which the stream keeps its progress")
    parser.add_argument("--available-now", action="store_true", help="end the stream once the files that have arrived are processed")
    args = parser.parse_args(argv)
    if args.query == FEATURE_STREAM and not (args.output and args.checkpoint):
        parser.error(f"{FEATURE_STREAM} needs --output and --checkpoint")

    spark = SparkSession.builder.appName(f"tripflow-{args.query}").getOrCreate()
    if args.lakehouse:
        spark.conf.set(SHARED_ROOT, args.lakehouse)
    if args.query == FEATURE_STREAM:
        features = jobs.stream_features(jobs.stream_source(spark, args.data_dir))
        jobs.start_feature_sink(features, args.output, args.checkpoint, args.available_now).awaitTermination()
        return 0
    result = names[args.query](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    failed = args.query == "full_refresh" and result.filter("status = 'failed'").collect()
    for row in failed or []:
        print(f"{row['stage']} failed: {row['detail']}", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
