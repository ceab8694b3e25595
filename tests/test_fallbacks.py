"""Tables are spread over the cluster only where they have fewer partitions than it has cores."""

from pyspark.sql import functions as F
from tripflow.operators.models import with_split


def test_a_row_keeps_its_side_however_the_table_is_partitioned(spark):
    rows = spark.range(5000).withColumn("x", F.col("id") * 0.5)
    one, many = with_split(rows.coalesce(1)), with_split(rows.repartition(7))
    assert one.exceptAll(many).count() == 0
    assert 0.18 < one.filter("side = 'test'").count() / 5000 < 0.22


def test_equal_rows_are_drawn_one_by_one(spark):
    rows = spark.range(5000).selectExpr("id % 2 as x", "cast(null as double) as y")
    one, many = with_split(rows.coalesce(1)), with_split(rows.repartition(7))
    counts = {(r["x"], r["side"]): r["count"] for r in one.groupBy("x", "side").count().collect()}
    assert one.count() == 5000 and one.exceptAll(many).count() == 0
    assert all(0.17 < counts[x, "test"] / 2500 < 0.23 for x in (0, 1))
