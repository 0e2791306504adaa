"""How inputs are read: tables of part files as streams, return files, number texts, changed folders."""

import datetime as dt

from pyspark.sql import functions as F
from orderyard.functions.numbers import parse_decimal, parse_whole
from orderyard.plans.warehouse import build_dim_date, facts_outside_calendar
from orderyard.plans import staging
from orderyard.sources.store import FileSystem, TableStore


def test_a_final_line_feed_makes_a_number_malformed(spark):
    rows = spark.createDataFrame([("3",), (" 3 ",), ("3\n",)], "t string").select(
        parse_whole("t").alias("whole"), parse_decimal("t", 12, 2).alias("decimal")).collect()
    assert [r["whole"] for r in rows] == [3, 3, None]
    assert [r["decimal"] is None for r in rows] == [False, False, True]


def test_calendar_text_and_facts_outside_it(spark):
    calendar = build_dim_date(spark, "2024-01-01 00:00:00")
    day = calendar.where("date_id = 20140103").first().asDict()
    day.pop("tbl_last_dt")
    assert day == {"date_id": 20140103, "full_date": dt.date(2014, 1, 3), "days": "03", "month_short": "JAN",
                   "month_num": "01", "month_long": "January", "day_of_week_short": "6", "day_of_week_long": "Friday",
                   "year": "2014", "quarter": "Q1"}
    facts = spark.createDataFrame([
        ("in", dt.date(2014, 1, 3), None), ("early", dt.date(1970, 12, 31), None),
        ("late", dt.date(2014, 1, 3), dt.date(2071, 3, 17)), ("last", dt.date(2071, 3, 16), dt.date(1971, 1, 1))],
        "order_code string, order_date date, ship_date date")
    assert {r["order_code"] for r in facts_outside_calendar(facts, calendar).collect()} == {"early", "late"}


def test_fingerprint_changes_with_the_files(spark, scratch):
    files = FileSystem(spark, scratch)
    spark.range(3).write.parquet(f"{scratch}/t/a.parquet")
    before = files.fingerprint(f"{scratch}/t")
    assert files.fingerprint(f"{scratch}/t") == before
    spark.range(3).write.parquet(f"{scratch}/t/b.parquet")
    assert files.fingerprint(f"{scratch}/t") != before


def test_staging_parses_each_extract_row_once(spark, scratch):
    parsed = spark.sparkContext.accumulator(0)

    def parse(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch
    rows = spark.range(20).selectExpr("id", "id % 4 > 0 AS accepted", "if(id % 4 > 0, null, 'bad id') AS reject_reason")
    staged = staging.stage_once(TableStore(spark, f"{scratch}/staging"), "stg", lambda: rows.mapInArrow(parse, rows.schema))
    assert (staged.filter("accepted").count(), staged.filter("NOT accepted").count(), parsed.value) == (15, 5, 20)
