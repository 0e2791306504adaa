"""Edge cases on small rows built here: parsing, last-wins, blanks, returns and rounding."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderyard.plans.feed import type_order_feed
from orderyard.plans.normalize import apply_batch
from orderyard.schemas import ORDER_FEED_SCHEMA
from orderyard.sources.store import TableStore

AS_OF = "2024-01-01 00:00:00"


def feed_row(row_id, **kw):
    base = dict(order_id="NO-2014-1", order_date="1/5/2014", ship_date="1/6/2014", ship_mode="Ground",
                customer_id="AB-1", customer_name="Ann Bee", segment="Retail", postal_code="00501",
                city="Town", state="State", country="Land", region="Oceania", market="Pacific",
                product_id="KIT-1", category="Kitchen", sub_category="Knives", product_name="Knife",
                sales="$1,234.50", quantity="2", discount="0.2", profit="-$12.50", shipping_cost="1.00",
                order_priority="High")
    base.update(kw)
    return tuple([row_id] + [base[f.name] for f in ORDER_FEED_SCHEMA.fields[1:]])


def typed(spark, rows):
    return type_order_feed(spark.createDataFrame(rows, ORDER_FEED_SCHEMA)).orderBy("row_id").collect()


def model_of(spark, scratch, rows, returns=None):
    raw = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
    accepted = type_order_feed(raw).filter(F.col("accepted"))
    ret = None if returns is None else spark.createDataFrame(returns, "returned string, order_id string, region string")
    store = TableStore(spark, scratch)
    return apply_batch(accepted, ret, None, AS_OF, lambda name, build: store.write_once(name, build))


def test_dates_both_forms_and_impossible_day(spark):
    rows = typed(spark, [feed_row(1, order_date="1/5/2014"), feed_row(2, order_date="01/05/2014"),
                         feed_row(3, order_date="2/30/2014"), feed_row(4, order_date="2014-05-06")])
    assert [r["order_date"] for r in rows[:2]] == [dt.date(2014, 1, 5)] * 2
    assert [r["accepted"] for r in rows] == [True, True, False, False]
    assert "bad order_date" in rows[2]["reject_reason"]


def test_money_forms(spark):
    rows = typed(spark, [feed_row(1, sales="$1,234.50"), feed_row(2, sales="-$12.50"), feed_row(3, sales=""),
                         feed_row(4, sales="(12.50)"), feed_row(5, sales="$5.00USD"), feed_row(6, sales=None)])
    assert [r["sales"] for r in rows] == [Decimal("1234.50"), Decimal("-12.50"), Decimal("0.00"), None, None,
                                          Decimal("0.00")]
    assert [r["accepted"] for r in rows] == [True, True, True, False, False, True]


def test_discount_rounds_to_four_then_two_places(spark):
    rows = typed(spark, [feed_row(1, discount="0.002"), feed_row(2, discount="0.12496"), feed_row(3, discount="0.2 ")])
    assert [r["discount"] for r in rows] == [Decimal("0.00"), Decimal("0.13"), Decimal("0.20")]


def test_quantity_must_be_digits(spark):
    rows = typed(spark, [feed_row(1, quantity="3"), feed_row(2, quantity="-3"), feed_row(3, quantity="3.0"),
                         feed_row(4, quantity="x")])
    assert [r["accepted"] for r in rows] == [True, False, False, False]


def test_blank_codes_and_widths_reject(spark):
    rows = typed(spark, [feed_row(1, customer_id="  "), feed_row(2, product_name="x" * 201),
                         feed_row(3, product_name="x" * 200)])
    assert [r["accepted"] for r in rows] == [False, False, True]
    assert rows[0]["reject_reason"] == "blank customer_code" and rows[0]["order_code"] is None


def test_repeat_overwrites_and_later_blank_priority_wins(spark, scratch):
    model = model_of(spark, scratch, [feed_row(1, quantity="2"), feed_row(2, quantity="5", order_priority="")])
    (line,) = model.order_product.collect()
    (order,) = model.order.collect()
    assert line["quantity"] == 5 and order["order_priority"] is None


def test_first_category_and_last_product_name(spark, scratch):
    model = model_of(spark, scratch, [
        feed_row(1, category="Kitchen", product_name="Old"),
        feed_row(2, order_id="NO-2014-2", category="Home", product_name="New")])
    (sub,) = model.subcategory.collect()
    cats = {r["category_id"]: r["category_name"] for r in model.category.collect()}
    assert cats[sub["category_id"]] == "Kitchen"
    assert [r["product_name"] for r in model.product.collect()] == ["New"]


def test_new_customer_with_blank_segment_is_dropped(spark, scratch):
    model = model_of(spark, scratch, [feed_row(1), feed_row(2, order_id="NO-2014-2", customer_id="ZZ-9", segment=" ")])
    assert [r["customer_code"] for r in model.customer.collect()] == ["AB-1"]
    assert [r["order_code"] for r in model.order.collect()] == ["NO-2014-1"]


def test_blank_postal_code_location_and_leading_zeros(spark, scratch):
    model = model_of(spark, scratch, [feed_row(1, postal_code=""), feed_row(2, order_id="NO-2014-2", postal_code=""),
                                      feed_row(3, order_id="NO-2014-3", postal_code="00501")])
    geos = sorted((r["postal_code"] or "") for r in model.geo.collect())
    assert geos == ["", "00501"]
    assert model.order.select("geo_id").distinct().count() == 2


def test_return_flags(spark, scratch):
    rows = [feed_row(i, order_id=f"NO-{i}") for i in range(1, 6)]
    # Made-up return rows for the test: trimmed and upper-cased flags, a later "No", an unknown order.
    returns = [(" yes ", "NO-1", "x"), ("T", "NO-2", "x"), ("No", "NO-3", "x"), ("1", "NO-4", "x"),
               ("Yes", "NO-5", "x"), ("No", "NO-5", "x"), ("Yes", "NO-404", "x")]
    model = model_of(spark, scratch, rows, returns)
    flags = {r["order_code"]: r["returned_flag"] for r in model.returns.collect()}
    assert flags == {"NO-1": "Y", "NO-2": "Y", "NO-3": "N", "NO-4": "N", "NO-5": "Y"}
