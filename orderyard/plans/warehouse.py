"""The star schema: calendar, three type 1 dimensions and the order-line fact.

Dimensions are merged on their ids; staged facts resolve natural keys to
dimension ids and compute date keys; the fact merges on (order_code,
product_id), keeping fact ids of matches and numbering new keys after the
current maximum. The fact is written per order period; an increment rewrites
only the periods holding its matched or new rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.functions.dates import date_key, month_name, stamp, two_digits, weekday_name
from orderyard.operators.upsert import check_unique, merge_type1, upsert_by_key
from orderyard.schemas import FACT_COLUMNS, FACT_MERGE_UPDATES, FACT_PRIORITY_WIDTH
from orderyard.sources.periods import PeriodTable

CALENDAR_START = "1971-01-01"
CALENDAR_DAYS = 36600

DIM_CUSTOMER = ["customer_id", "customer_code", "customer_name", "segment_name", "tbl_last_dt"]
DIM_PRODUCT = ["product_id", "product_code", "product_name", "subcategory_name", "category_name",
               "tbl_last_dt"]
DIM_ADDRESS = ["address_id", "region", "country", "state", "city", "postal_code", "market", "tbl_last_dt"]
# Texts that a dimension row must have.
REQUIRED_CUSTOMER = ["customer_code", "customer_name", "segment_name"]
REQUIRED_PRODUCT = ["product_code", "product_name", "subcategory_name", "category_name"]
ADDRESS_MATCH = ["region", "country", "state", "city", "market"]


class ForeignKeyError(ValueError):
    """A fact refers to a calendar day or dimension row that does not exist."""


def build_dim_date(spark: SparkSession, as_of: str, start: str = CALENDAR_START,
                   days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from `start`: a yyyyMMdd key and English text attributes
    (weekday digit with Sunday as 1, quarter as Q1-Q4)."""
    d = F.col("full_date")
    return (spark.range(days)
            .select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date"))
            .select(
                date_key(d).alias("date_id"), d,
                two_digits(F.dayofmonth(d)).alias("days"),
                F.upper(F.substring(month_name(d), 1, 3)).alias("month_short"),
                two_digits(F.month(d)).alias("month_num"),
                month_name(d).alias("month_long"),
                F.dayofweek(d).cast("string").alias("day_of_week_short"),
                weekday_name(d).alias("day_of_week_long"),
                F.year(d).cast("string").alias("year"),
                F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
                stamp(as_of).alias("tbl_last_dt")))


def facts_outside_calendar(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged facts with an order or ship date before the first or after the last calendar day."""
    days = calendar.agg(F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"))
    outside = [~F.col(c).between(F.col("first_day"), F.col("last_day")) for c in ("order_date", "ship_date")]
    return (staged.crossJoin(F.broadcast(days))  # one row
            .filter(F.coalesce(outside[0], F.lit(False)) | F.coalesce(outside[1], F.lit(False)))
            .drop("first_day", "last_day"))


def _required(df: DataFrame, cols: list[str]):
    missing = F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in cols])
    return missing


def dimension_source(staged: DataFrame, columns: list[str], required: list[str], as_of: str):
    """Accepted staged rows split into merge source and rejects (a required text is NULL).
    A NULL stamp becomes the batch time."""
    rows = staged.filter(F.col("accepted")).withColumn("_missing", _required(staged, required))
    good = (rows.filter(F.col("_missing") == "")
            .withColumn("tbl_last_dt", F.coalesce(F.col("tbl_last_dt"), stamp(as_of)))
            .select(*columns))
    bad = rows.filter(F.col("_missing") != "").select(
        "source_id", *columns, F.col("_missing").alias("reject_reason"))
    return good, bad


def merge_dimension(cur: DataFrame | None, source: DataFrame, key: str, columns: list[str],
                    what: str) -> DataFrame:
    """Type 1 merge; fails, leaving the target unchanged, if the source repeats an id."""
    check_unique(source, [key], what)
    return merge_type1(cur, source, [key], columns)


def resolve_fact_keys(staged: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_address: DataFrame) -> DataFrame:
    """Staged rows with customer, product and address ids and both date keys.

    Codes match exactly; an address matches on region, country, state, city and
    market, with a NULL postal code equal to NULL. `resolved` is true when all
    three ids are found and the order date is present. One row per staged row.
    """
    customers = dim_customer.groupBy("customer_code").agg(F.min("customer_id").alias("customer_id"))
    products = dim_product.groupBy("product_code").agg(F.min("product_id").alias("product_id"))
    addresses = (dim_address.groupBy(*ADDRESS_MATCH, "postal_code")
                        .agg(F.min("address_id").alias("address_id"))
                        .select("address_id", *[F.col(c).alias("_a_" + c) for c in ADDRESS_MATCH + ["postal_code"]]))
    cond = None
    for c in ADDRESS_MATCH:
        part = F.col(c) == F.col("_a_" + c)
        cond = part if cond is None else cond & part
    cond = cond & F.col("postal_code").eqNullSafe(F.col("_a_postal_code"))
    joined = (staged.join(customers, "customer_code", "left").join(products, "product_code", "left")
              .join(addresses, cond, "left")
              .drop(*["_a_" + c for c in ADDRESS_MATCH + ["postal_code"]]))
    resolved = (F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                & F.col("address_id").isNotNull() & F.col("order_date").isNotNull())
    return (joined.withColumn("order_date_id", date_key("order_date"))
            .withColumn("ship_date_id", date_key("ship_date"))
            .withColumn("resolved", resolved))


def fact_source(resolved_rows: DataFrame, as_of: str):
    """Resolved rows in the fact layout, split into merge source and rejects
    (a priority wider than the fact's column)."""
    rows = resolved_rows.filter(F.col("resolved"))
    wide = F.coalesce(F.char_length("order_priority") > FACT_PRIORITY_WIDTH, F.lit(False))
    shaped = rows.withColumn("tbl_last_dt", F.coalesce(F.col("src_tbl_last_dt"), stamp(as_of)))
    cols = [c for c in FACT_COLUMNS if c != "fact_id"]
    return shaped.filter(~wide).select(*cols), shaped.filter(wide).select(
        *cols, F.lit("too wide order_priority").alias("reject_reason"))


def merge_fact(cur: DataFrame | None, source: DataFrame, max_fact_id: int | None = None) -> DataFrame:
    """Merge on (order_code, product_id): matches take the 13 source values and keep
    their fact_id; new keys get ids after the current maximum in key order."""
    check_unique(source, ["order_code", "product_id"], "fact_order_line")
    merged = upsert_by_key(cur.select(*FACT_COLUMNS) if cur is not None else None, source,
                           ["order_code", "product_id"], "1970-01-01 00:00:00", id_col="fact_id",
                           update_cols=FACT_MERGE_UPDATES, restamp=False, start_id=max_fact_id)
    return merged.select(*FACT_COLUMNS)


def check_fact_keys(fact: DataFrame, calendar: DataFrame) -> None:
    """Fail when an order date key, or a present ship date key, is not a calendar day."""
    days = F.broadcast(calendar.select("date_id"))  # a fixed-size calendar
    bad_order = fact.join(days, fact["order_date_id"] == days["date_id"], "left_anti")
    ships = fact.filter(F.col("ship_date_id").isNotNull())
    bad_ship = ships.join(days, ships["ship_date_id"] == days["date_id"], "left_anti")
    for what, rows in (("order_date_id", bad_order), ("ship_date_id", bad_ship)):
        hit = rows.select("order_code", what).limit(1).collect()
        if hit:
            raise ForeignKeyError(f"fact_order_line.{what} {hit[0][what]} is not in dim_date")


@dataclass
class Star:
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_ship_address: DataFrame
    dim_date: DataFrame
    fact: PeriodTable

    def fact_rows(self) -> DataFrame:
        return self.fact.read().select(*FACT_COLUMNS)


def facts_by_delivery(star: Star, first_delivery: int) -> DataFrame:
    """Facts with codes, names and places from their dimensions; ids up to `first_delivery` came with the first one."""
    customers = star.dim_customer.select("customer_id", "customer_code", "customer_name")
    products = star.dim_product.select("product_id", "product_code", "product_name")
    places = star.dim_ship_address.select("address_id", "region", "city")
    facts = star.fact.read().withColumn("inserted_by", F.when(F.col("fact_id") <= first_delivery, 1).otherwise(2))
    return facts.join(customers, "customer_id").join(products, "product_id").join(places, "address_id").select(
        "order_code", "product_code", "inserted_by", "order_date_id", "ship_date_id", "customer_code", "customer_name",
        "product_name", "region", "city", "order_priority", "ship_mode", "quantity", "discount", "sales", "profit",
        "shipping_cost", "returned_flag")


def sales_by_market_quarter(fact: DataFrame, dim_address: DataFrame, calendar: DataFrame) -> DataFrame:
    """Totals per ship market and calendar quarter of the order date, summed per address and day before the names join."""
    sums = [F.sum("quantity").alias("quantity"), *[F.sum(m).cast("decimal(22,2)").alias(m) for m in ("sales", "profit", "shipping_cost")]]
    daily = fact.groupBy("address_id", "order_date_id").agg(F.count(F.lit(1)).alias("line_count"), *sums)
    days = calendar.select(F.col("date_id").alias("order_date_id"), "year", "quarter")
    return (daily.join(days, "order_date_id").join(dim_address.select("address_id", "market"), "address_id")
            .groupBy("market", "year", "quarter").agg(F.sum("line_count").alias("line_count"), *sums))


def publish_fact(table: PeriodTable, fact_rows: DataFrame, calendar: DataFrame,
                 rewritten: list[str] | None) -> None:
    """Write the rows of the rewritten periods (or all), check keys on the written
    files, then publish; a failed check publishes nothing."""
    version, written = table.write_periods(fact_rows)
    check_fact_keys(table.read_version(version, written), calendar)
    max_row = table.read_version(version, written).agg(F.max("fact_id")).first()[0]
    current = table.manifest()
    max_id = max(int(max_row or 0), int(current["max_fact_id"]) if current and rewritten is not None else 0)
    table.publish(version, written, rewritten, max_id)


def refresh_periods(table: PeriodTable, source: DataFrame, calendar: DataFrame) -> None:
    """Merge `source` into the published fact, rewriting only the affected periods."""
    check_unique(source, ["order_code", "product_id"], "fact_order_line")
    # Periods that lose a matched row or gain a source row; at most one per period.
    keys = source.select("order_code", "product_id")
    old_periods = (table.read().select("order_code", "product_id", "order_period")
                   .join(keys, ["order_code", "product_id"])
                   .select(F.col("order_period").alias("p")))
    new_periods = source.select(table.period_column().alias("p"))
    affected = sorted(r["p"] for r in old_periods.union(new_periods).distinct().collect())
    manifest = table.manifest()
    max_id = int(manifest["max_fact_id"]) if manifest else 0
    old = table.read(affected).select(*FACT_COLUMNS)
    merged = merge_fact(old, source, max_fact_id=max_id)
    publish_fact(table, merged, calendar, affected)
