"""Connected components of a table of links, without gathering links anywhere."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def _plain_plans(spark: SparkSession) -> Iterator[None]:
    """Plan without inferred constraints: checkpoints hand them on, so that each round would take longer to plan."""
    name = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every node of ``links`` (a, b: long).

    Large-star and small-star steps take turns until nothing changes. Every step
    hangs nodes directly under smaller ones, so the number of rounds grows with
    the logarithm of the longest path. Each round is cut from its history by
    ``checkpoint()``, which writes to the shared checkpoint folder.
    """
    with _plain_plans(links.sparkSession):
        return _components(links)


def _components(links: DataFrame) -> DataFrame:
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    known = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        edges = small.where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
