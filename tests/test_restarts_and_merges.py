"""Stopped jobs finish as one clean run; merges are idempotent; range reads prune periods."""

import pytest
from pyspark.sql import functions as F
from orderyard.operators.upsert import RepeatedKeyError
from orderyard.plans import warehouse
from orderyard.plans.normalize import MODEL_TABLES, PUBLIC_COLUMNS


def _tables(load):
    return {t: sorted(map(tuple, load.model.table(t).select(*PUBLIC_COLUMNS[t]).collect()), key=repr)
            for t in MODEL_TABLES}


def _fact(df):
    return sorted(map(tuple, df.select(*warehouse.FACT_COLUMNS).collect()), key=repr)


def test_dimension_merge_twice_equals_once_and_nulls_overwrite(spark):
    cols = warehouse.DIM_ADDRESS
    schema = ("address_id long, region string, country string, state string, city string, "
              "postal_code string, market string, tbl_last_dt timestamp_ntz")
    cur = spark.createDataFrame([(1, "R", "C", "S", "X", "00501", "M", None), (2, "R", "C", "S", "Y", None, "M", None)], schema)
    src = spark.createDataFrame([(1, "R", "C", "S", "X", None, "M", None), (3, "R", "C", "S", "Z", "1", "M", None)], schema)
    once = warehouse.merge_dimension(cur, src, "address_id", cols, "dim")
    twice = warehouse.merge_dimension(once, src, "address_id", cols, "dim")
    got = sorted(map(tuple, twice.collect()))
    assert got == sorted(map(tuple, once.collect()))
    assert [r for r in got if r[0] == 1][0][5] is None and len(got) == 3


def test_merge_source_with_repeated_key_fails(spark):
    schema = "customer_id long, customer_code string, customer_name string, segment_name string, tbl_last_dt timestamp_ntz"
    src = spark.createDataFrame([(1, "A", "a", "s", None), (1, "B", "b", "s", None)], schema)
    with pytest.raises(RepeatedKeyError):
        warehouse.merge_dimension(None, src, "customer_id", warehouse.DIM_CUSTOMER, "dim_customer")
