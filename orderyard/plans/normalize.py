"""Normalization of the typed order feed into ten keyed tables.

The same code applies a full load (into empty tables) and an incremental batch
(onto the current state): each table's source is computed from the batch's
accepted rows, then upserted with stable ids. Each table is published before the
next is computed from it, which also cuts the lineage between stages.

Rows are reduced before any join: those with equal values count once before the
customer, order and product lookups, and lines are picked per (order, product), so
the hot customer's rows are combined map-side and the joins move few rows per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderyard.functions.dates import stamp
from orderyard.operators.latest import earliest_by, equal_rows_once, latest_by
from orderyard.operators.lookup import null_safe_condition
from orderyard.operators.upsert import upsert_by_key
from orderyard.plans.feed import returned_order_codes
from orderyard.schemas import GEO_PARTS, MEASURES

PRODUCT_CODE_WIDTH = 30

MODEL_TABLES = ["segment", "geo", "ship_mode", "category", "subcategory",
                "product", "customer", "order", "order_product", "return"]

# What names a row of each table in the feed.
TABLE_KEYS = {
    "segment": ["segment_name"], "geo": GEO_PARTS, "ship_mode": ["ship_mode_name"], "category": ["category_name"],
    "subcategory": ["subcategory_name"], "product": ["product_code"], "customer": ["customer_code"],
    "order": ["order_code"], "order_product": ["order_code", "product_code"], "return": ["order_code"],
}

# The tables that each table's rows refer to.
MADE_FROM = {"subcategory": ["category"], "product": ["subcategory"], "customer": ["segment"],
             "order": ["customer", "ship_mode", "geo"], "order_product": ["order", "product"], "return": ["order"]}

ORDER_HEADER = ["order_date", "ship_date", "order_priority", "customer_id",
                "ship_mode_id", "geo_id"]


@dataclass
class Model:
    """The normalized tables. Last-wins tables keep `src_row_id`, the feed row they hold."""
    segment: DataFrame
    geo: DataFrame
    ship_mode: DataFrame
    category: DataFrame
    subcategory: DataFrame
    product: DataFrame
    customer: DataFrame
    order: DataFrame
    order_product: DataFrame
    returns: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, "returns" if name == "return" else name)

    def tables(self) -> dict[str, DataFrame]:
        return {("return" if f.name == "returns" else f.name): getattr(self, f.name)
                for f in fields(self)}


# Columns each table shows to its readers, in order.
PUBLIC_COLUMNS = {
    "segment": ["segment_id", "segment_name", "tbl_last_dt"],
    "geo": ["geo_id"] + GEO_PARTS + ["tbl_last_dt"],
    "ship_mode": ["ship_mode_id", "ship_mode_name", "tbl_last_dt"],
    "category": ["category_id", "category_name", "tbl_last_dt"],
    "subcategory": ["subcategory_id", "subcategory_name", "category_id", "tbl_last_dt"],
    "product": ["product_id", "product_code", "product_name", "subcategory_id", "tbl_last_dt"],
    "customer": ["customer_id", "customer_code", "customer_name", "segment_id", "tbl_last_dt"],
    "order": ["order_id", "order_code"] + ORDER_HEADER + ["tbl_last_dt"],
    "order_product": ["order_id", "product_id", "order_code", "product_code"] + MEASURES + ["tbl_last_dt"],
    "return": ["order_id", "order_code", "returned_flag", "tbl_last_dt"],
}


def public(model: Model, name: str) -> DataFrame:
    return model.table(name).select(*PUBLIC_COLUMNS[name])


Put = Callable[[str, Callable[[], DataFrame]], DataFrame]


def _names(accepted: DataFrame, column: str, name: str) -> DataFrame:
    return accepted.filter(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()


def with_referenced(tables: list[str]) -> set[str]:
    """The named tables and all that they refer to, directly or through others."""
    return set(tables).union(*[with_referenced(MADE_FROM.get(t, [])) for t in tables])


def apply_batch(accepted: DataFrame, returns: DataFrame | None, cur: Model | None,
                as_of: str, put: Put, stored: bool = False,
                changes_only: bool = False, tables: list[str] = MODEL_TABLES) -> Model:
    """Upsert one batch of accepted feed rows (and return rows) into the model.

    `put(name, build)` publishes a table state and returns it read back; a
    restartable caller may return an already published state instead of building.
    The ten tables each read the accepted rows, so these are published first unless
    they are `stored` rows already; the typing plan then runs once. With
    `changes_only`, `build` gives only the rows that the batch touches, and `put`
    has to return them put over the current state. Of the ten, only the `tables`
    asked for and those they refer to are made; the others are None in the model.
    """
    upsert = partial(upsert_by_key, changes_only=changes_only)
    if not stored:
        rows = accepted
        accepted = put("accepted_rows", lambda: rows)

    wanted = with_referenced(tables)

    def make(name, build):
        return put(name, build) if name in wanted else None

    def current(name):
        return None if cur is None else cur.table(name)

    segment = make("segment", lambda: upsert(
        current("segment"), _names(accepted, "segment", "segment_name"), ["segment_name"],
        as_of, id_col="segment_id"))
    geo = make("geo", lambda: upsert(
        current("geo"), accepted.select(*GEO_PARTS).distinct(), GEO_PARTS, as_of,
        id_col="geo_id", null_safe=True))
    ship_mode = make("ship_mode", lambda: upsert(
        current("ship_mode"), _names(accepted, "ship_mode", "ship_mode_name"),
        ["ship_mode_name"], as_of, id_col="ship_mode_id"))
    category = make("category", lambda: upsert(
        current("category"), _names(accepted, "category", "category_name"),
        ["category_name"], as_of, id_col="category_id"))

    def subcategory_source():
        rows = accepted.filter(F.col("category").isNotNull() & F.col("sub_category").isNotNull())
        first = earliest_by(equal_rows_once(rows, ["sub_category", "category"], agg=F.min), ["sub_category"], ["category"])
        cats = category.select("category_id", F.col("category_name").alias("category"))
        return first.join(cats, "category").select(
            F.col("sub_category").alias("subcategory_name"), "category_id")

    subcategory = make("subcategory", lambda: upsert(
        current("subcategory"), subcategory_source(), ["subcategory_name"], as_of,
        id_col="subcategory_id", insert_cols=["category_id"]))

    def product_source():
        rows = accepted.filter(F.col("sub_category").isNotNull()
                               & (F.char_length("product_code") <= PRODUCT_CODE_WIDTH))
        offered = equal_rows_once(rows, ["product_code", "sub_category", "product_name"])
        subs = subcategory.select("subcategory_id", F.col("subcategory_name").alias("sub_category"))
        resolved = offered.join(subs, "sub_category")
        return latest_by(resolved, ["product_code"], ["product_name", "subcategory_id"]) \
            .withColumnRenamed("row_id", "src_row_id")

    product = make("product", lambda: upsert(
        current("product"), product_source(), ["product_code"], as_of, id_col="product_id",
        update_cols=["product_name", "subcategory_id"], order_col="src_row_id"))

    def customer_source():
        offered = equal_rows_once(accepted.filter(F.col("segment").isNotNull()),
                                  ["customer_code", "segment", "customer_name"])
        segs = segment.select("segment_id", F.col("segment_name").alias("segment"))
        resolved = offered.join(segs, "segment")
        return latest_by(resolved, ["customer_code"], ["customer_name", "segment_id"]) \
            .withColumnRenamed("row_id", "src_row_id")

    customer = make("customer", lambda: upsert(
        current("customer"), customer_source(), ["customer_code"], as_of, id_col="customer_id",
        update_cols=["customer_name", "segment_id"], order_col="src_row_id"))

    def order_source():
        header = ["order_date", "ship_date", "order_priority", "ship_mode"] + GEO_PARTS
        offered = equal_rows_once(accepted.filter(F.col("ship_mode").isNotNull()),
                                  ["order_code", "customer_code"] + header)
        known = offered.join(customer.select("customer_code", "customer_id"), "customer_code")
        latest = latest_by(known, ["order_code"], header + ["customer_id"])
        modes = ship_mode.select("ship_mode_id", F.col("ship_mode_name").alias("ship_mode"))
        geos = geo.select("geo_id", *[F.col(p).alias("_g_" + p) for p in GEO_PARTS])
        located = latest.join(modes, "ship_mode").join(
            geos, null_safe_condition_renamed(latest, geos, GEO_PARTS))
        return located.select("order_code", *ORDER_HEADER, F.col("row_id").alias("src_row_id"))

    order = make("order", lambda: upsert(
        current("order"), order_source(), ["order_code"], as_of, id_col="order_id",
        update_cols=ORDER_HEADER, order_col="src_row_id"))

    def line_source():
        latest = latest_by(accepted, ["order_code", "product_code"], MEASURES)
        with_order = latest.join(order.select("order_code", "order_id"), "order_code")
        products = product.select("product_code", "product_id")
        return with_order.join(products, "product_code").withColumnRenamed("row_id", "src_row_id")

    order_product = make("order_product", lambda: upsert(
        current("order_product"), line_source(), ["order_code", "product_code"], as_of,
        insert_cols=["order_id", "product_id"], update_cols=MEASURES, order_col="src_row_id"))

    def return_source():
        flagged = order.select("order_id", "order_code")
        if changes_only:
            touched = accepted.select("order_code")
            if returns is not None:
                touched = touched.union(returned_order_codes(returns).select("order_code"))
            flagged = flagged.join(touched.distinct(), "order_code", "left_semi")
        if returns is not None:
            hits = returned_order_codes(returns).withColumn("_hit", F.lit(True))
            flagged = flagged.join(hits, "order_code", "left")
        else:
            flagged = flagged.withColumn("_hit", F.lit(None).cast("boolean"))
        before = current("return")
        if before is not None:
            flagged = flagged.join(before.select("order_code", F.col("returned_flag").alias("_was")),
                                   "order_code", "left")
        else:
            flagged = flagged.withColumn("_was", F.lit(None).cast("string"))
        flag = F.when(F.col("_hit") | (F.col("_was") == "Y"), "Y").otherwise("N")
        return flagged.select("order_id", "order_code", flag.alias("returned_flag"))

    returns_table = make("return", lambda: upsert(
        current("return"), return_source(), ["order_code"], as_of,
        insert_cols=["order_id"], update_cols=["returned_flag"]))

    return Model(segment, geo, ship_mode, category, subcategory, product, customer,
                 order, order_product, returns_table)


def null_safe_condition_renamed(left: DataFrame, right: DataFrame, parts: list[str]):
    cond = None
    for p in parts:
        c = left[p].eqNullSafe(right["_g_" + p])
        cond = c if cond is None else cond & c
    return cond


def dropped_keys(accepted: DataFrame, model: Model) -> DataFrame:
    """The (order, product) codes of accepted feed rows that reach no order line."""
    lines = model.order_product.select("order_code", "product_code")
    return accepted.select(*lines.columns).join(lines, lines.columns, "left_anti").distinct()


def waiting_keys(accepted: DataFrame, model: Model) -> DataFrame:
    """The codes of accepted feed rows that a later batch can still complete.

    They reach no order line, or their customer or sub-category is not known yet,
    so that their order or product may hold the values of an older row.
    """
    lines = model.order_product.select("order_code", "product_code", F.lit(True).alias("_line"))
    customers = model.customer.select("customer_code", F.lit(True).alias("_customer"))
    subs = model.subcategory.select(F.col("subcategory_name").alias("sub_category"), F.lit(True).alias("_sub"))
    keys = ["order_code", "product_code", "customer_code", "sub_category"]
    placed = (accepted.select(*keys).join(lines, ["order_code", "product_code"], "left")
              .join(customers, "customer_code", "left").join(subs, "sub_category", "left"))
    waits = (F.col("_line").isNull() | F.col("_customer").isNull()
             | (F.col("sub_category").isNotNull() & F.col("_sub").isNull()))
    return placed.filter(waits).select(*keys).distinct()


def rows_with_keys(accepted: DataFrame, keys: DataFrame) -> DataFrame:
    """Accepted rows whose codes are listed in `keys`, nulls equal.

    Whole rows are many times wider than their codes. With `keys` stored first,
    Spark knows how few they are and leaves the rows where they lie.
    """
    listed = keys.select([F.col(c).alias("_k_" + c) for c in keys.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_k_" + c)) for c in keys.columns])
    return accepted.join(listed, same, "left_semi")
