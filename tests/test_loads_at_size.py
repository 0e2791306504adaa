"""Loads read only the tables that they need, and move whole rows only where they have to."""

import os

from pyspark.sql import functions as F
from orderyard.operators.latest import equal_rows_once, latest_by
from orderyard.operators.lookup import spread
from orderyard.plans.normalize import rows_with_keys


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _folder_with(scratch, sf_dir, *tables) -> str:
    for t in tables:
        os.symlink(f"{sf_dir}/{t}.parquet", f"{scratch}/{t}.parquet")
    return scratch


def test_equal_rows_count_once_before_the_latest_is_picked(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (5, "a", "y"), (7, "a", "x"), (7, "a", None), (2, "b", None), (3, "b", None)],
                                 "row_id long, code string, name string")
    once = equal_rows_once(rows, ["code", "name"])
    assert once.count() == 4
    assert sorted(latest_by(once, ["code"], ["name"]).collect()) == sorted(latest_by(rows, ["code"], ["name"]).collect())


def test_rows_are_found_by_keys_with_nulls(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", "x", 2), (None, None, 3)], "p string, q string, n int")
    keys = spark.createDataFrame([("a", None), (None, None)], "p string, q string")
    assert sorted(r["n"] for r in rows_with_keys(rows, keys).collect()) == [1, 3]


def test_rows_of_one_row_group_are_spread_over_all_cores(spark, scratch):
    spark.range(40_000, numPartitions=1).selectExpr("id", "sha2(string(id), 256) AS v").write.parquet(f"{scratch}/one")
    sizes = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        one, cores = spark.read.parquet(f"{scratch}/one"), spark.sparkContext.defaultParallelism
        assert one.rdd.getNumPartitions() > cores  # many pieces, of which one has all the rows
        rows = spread(one)
        most = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert most * cores <= 2 * 40_000
        assert rows.distinct().count() == rows.count() == 40_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    even = spark.range(1000, numPartitions=cores)
    assert spread(even) is even
