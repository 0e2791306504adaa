"""Dense surrogate ids: equal to a global row_number in key order, for any layout."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderyard.operators import keys
from orderyard.operators.upsert import upsert_by_key


def _reference_ids(df, key, start=0):
    w = Window.orderBy(F.col(key).asc_nulls_first())
    return {r[key]: r["rid"] for r in df.withColumn("rid", F.row_number().over(w) + start).collect()}


def test_many_rows_match_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).cast("string").alias("code"))
    df = df.unionByName(spark.createDataFrame([(None,)], "code string"))
    for parts in (1, 3, 7):
        got = keys.assign_dense_ids(df.repartition(parts), ["code"], "cid", 100, num_partitions=5)
        ids = {r["code"]: r["cid"] for r in got.collect()}
        assert ids == _reference_ids(df, "code", 100)


def test_few_rows_match_row_number(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "code string")
    ids = {r["code"]: r["cid"] for r in keys.assign_dense_ids(df, ["code"], "cid").collect()}
    assert ids == {None: 1, "a": 2, "b": 3, "c": 4}


def test_upsert_keeps_ids_and_numbers_new_keys_after_max(spark):
    cur = upsert_by_key(None, spark.createDataFrame([("m", "x"), ("k", "y")], "code string, v string"),
                        ["code"], "2024-01-01 00:00:00", id_col="cid", update_cols=["v"])
    src = spark.createDataFrame([("m", "z"), ("a", "w"), ("z", "q")], "code string, v string")
    nxt = upsert_by_key(cur, src, ["code"], "2024-01-02 00:00:00", id_col="cid", update_cols=["v"])
    rows = {r["code"]: (r["cid"], r["v"], str(r["tbl_last_dt"])) for r in nxt.collect()}
    assert rows == {"k": (1, "y", "2024-01-01 00:00:00"), "m": (2, "z", "2024-01-02 00:00:00"),
                    "a": (3, "w", "2024-01-02 00:00:00"), "z": (4, "q", "2024-01-02 00:00:00")}


def test_upsert_with_order_column_keeps_newer_stored_row(spark):
    schema = "code string, v string, src_row_id long"
    cur = upsert_by_key(None, spark.createDataFrame([("m", "new", 9)], schema), ["code"],
                        "2024-01-01 00:00:00", id_col="cid", update_cols=["v"], order_col="src_row_id")
    src = spark.createDataFrame([("m", "old", 3)], schema)
    nxt = upsert_by_key(cur, src, ["code"], "2024-01-02 00:00:00", id_col="cid", update_cols=["v"],
                        order_col="src_row_id")
    (row,) = nxt.collect()
    assert (row["v"], row["src_row_id"], str(row["tbl_last_dt"])) == ("new", 9, "2024-01-02 00:00:00")
