"""Staging of the warehouse extracts: typed rows plus a reject reason per row.

Extract files bind by position and every field arrives as text. A row that
fails a rule is kept with its reason instead of failing the load, so any number
of bad rows is tolerated and accepted plus rejected always equals the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderyard.functions.dates import parse_iso_date, parse_stamp
from orderyard.functions.numbers import parse_decimal, parse_signed_long, parse_whole
from orderyard.functions.text import blank_to_null, failed_labels, is_blank, too_wide
from orderyard.operators.lookup import spread
from orderyard.schemas import (
    ADDRESS_EXTRACT_FIELDS, ADDRESS_WIDTHS, CUSTOMER_EXTRACT_FIELDS, CUSTOMER_WIDTHS,
    FACT_EXTRACT_FIELDS, FACT_STAGING_DEFAULT_WIDTH, FACT_STAGING_WIDTHS, PRODUCT_EXTRACT_FIELDS,
    PRODUCT_WIDTHS)
from orderyard.sources.store import TableStore


def by_position(raw: DataFrame, names: list[str]) -> DataFrame:
    """Bind fields by position; fields missing at the end of a short layout are NULL."""
    cols = [raw[raw.columns[i]].cast("string").alias(n) if i < len(raw.columns)
            else F.lit(None).cast("string").alias(n) for i, n in enumerate(names)]
    return raw.select(cols)


def _finish(values: DataFrame, kept_on_reject: list[str], columns: list[str]) -> DataFrame:
    accepted = F.col("_reasons") == F.lit("")
    return values.select(
        *[F.col(c) if c in kept_on_reject else F.when(accepted, F.col(c)).alias(c) for c in columns],
        accepted.alias("accepted"), F.when(~accepted, F.col("_reasons")).alias("reject_reason"))


def scan_dimension(raw: DataFrame, fields: list[str], widths: dict[str, int]) -> DataFrame:
    """Type one dimension extract: a long id, text kept exactly (blank as NULL) and a stamp."""
    t = by_position(raw, fields)
    id_col, text_cols = fields[0], fields[1:-1]
    flagged = t.select(
        F.col(id_col).alias("source_id"),
        parse_signed_long(F.col(id_col)).alias(id_col),
        *[blank_to_null(F.col(c)).alias(c) for c in text_cols],
        is_blank(F.col("tbl_last_dt")).alias("_b_stamp"),
        parse_stamp(F.col("tbl_last_dt")).alias("tbl_last_dt"),
    )
    checks = [(F.col(id_col).isNull(), f"bad {id_col}"),
              (~F.col("_b_stamp") & F.col("tbl_last_dt").isNull(), "bad tbl_last_dt")]
    checks += [(too_wide(F.col(c), w), f"too wide {c}") for c, w in widths.items()]
    values = flagged.withColumn("_reasons", failed_labels(checks))
    return _finish(values, ["source_id"], ["source_id"] + fields)


def scan_customer_extract(raw: DataFrame) -> DataFrame:
    return scan_dimension(raw, CUSTOMER_EXTRACT_FIELDS, CUSTOMER_WIDTHS)


def scan_product_extract(raw: DataFrame) -> DataFrame:
    return scan_dimension(raw, PRODUCT_EXTRACT_FIELDS, PRODUCT_WIDTHS)


def scan_address_extract(raw: DataFrame) -> DataFrame:
    return scan_dimension(raw, ADDRESS_EXTRACT_FIELDS, ADDRESS_WIDTHS)


FACT_STAGING_COLUMNS = ["order_code", "product_code", "order_date", "ship_date", "customer_code",
                        "region", "country", "state", "city", "postal_code", "market", "order_priority",
                        "ship_mode", "quantity", "discount", "sales", "profit", "shipping_cost",
                        "returned_flag", "src_tbl_last_dt"]
_FACT_TEXT = ["order_code", "customer_code", "product_code", "region", "country", "state", "city",
              "postal_code", "market", "order_priority", "ship_mode", "returned_flag"]
_FACT_PARSED = {
    "order_date": lambda c: parse_iso_date(c),
    "ship_date": lambda c: parse_iso_date(c),
    "src_tbl_last_dt": lambda c: parse_stamp(c),
    "quantity": lambda c: parse_whole(c, "int"),
    "discount": lambda c: parse_decimal(c, 5, 2),
    "sales": lambda c: parse_decimal(c, 12, 2),
    "profit": lambda c: parse_decimal(c, 12, 2),
    "shipping_cost": lambda c: parse_decimal(c, 12, 2),
}


def stage_facts(raw: DataFrame) -> DataFrame:
    """Type fact extract records: ISO dates, a 'yyyy-MM-dd HH:mm:ss' stamp, digits for
    quantity, decimals rounded half up to cents. Blank or missing fields are NULL and
    accepted; a value that fails its rule, or text wider than its column, rejects the row."""
    t = by_position(raw, FACT_EXTRACT_FIELDS)
    flagged = t.select(
        *[blank_to_null(F.col(c)).alias(c) for c in _FACT_TEXT],
        *[is_blank(F.col(c)).alias(f"_b_{c}") for c in _FACT_PARSED],
        *[parse(F.col(c)).alias(c) for c, parse in _FACT_PARSED.items()],
    )
    checks = [(~F.col(f"_b_{c}") & F.col(c).isNull(), f"bad {c}") for c in _FACT_PARSED]
    checks += [(too_wide(F.col(c), FACT_STAGING_WIDTHS.get(c, FACT_STAGING_DEFAULT_WIDTH)), f"too wide {c}")
               for c in _FACT_TEXT]
    values = flagged.withColumn("_reasons", failed_labels(checks))
    return _finish(values, ["order_code", "product_code"], FACT_STAGING_COLUMNS)


def _set_apart(store: TableStore, name: str, typed: DataFrame) -> None:
    """Replace a staging table with the accepted rows, and its table of rejects with the others.

    The typed rows are stored before they are parted, so each is parsed once.
    """
    typed = store.write(f"{name}_typed", typed)
    store.write(f"{name}_rejects", typed.filter(~F.col("accepted")).drop("accepted"))
    store.write(name, typed.filter(F.col("accepted")).drop("accepted", "reject_reason"))


def _both(accepted: DataFrame, rejects: DataFrame) -> DataFrame:
    """Staged rows and rejects together, told apart by `accepted`; a filter on it reads one table only."""
    return accepted.withColumns({"accepted": F.lit(True), "reject_reason": F.lit(None).cast("string")}).unionByName(
        rejects.withColumn("accepted", F.lit(False)))


def stage_once(store: TableStore, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A typed extract, staged under `name` with its rejects in a table of their own; staged before, it is reused."""
    if not store.has(name):
        _set_apart(store, name, build())
    return _both(store.read(name), store.read(f"{name}_rejects"))


def replace_fact_staging(warehouse: TableStore, load: TableStore, raw: DataFrame) -> DataFrame:
    """Type fact records into the warehouse's fact staging, which then holds only their accepted rows.

    `load` notes which state of the staging tables belongs to it. So a load that is
    started again goes on with what it staged, even if another has replaced it since.
    """
    if not load.has("staged_facts"):
        _set_apart(warehouse, "fact_staging", stage_facts(spread(raw)))
        paths = [(warehouse.published("fact_staging"), warehouse.published("fact_staging_rejects"))]
        load.write("staged_facts", warehouse.spark.createDataFrame(paths, "accepted string, rejects string"))
    at = load.read("staged_facts").first()
    read = warehouse.spark.read.parquet
    return _both(read(at["accepted"]), read(at["rejects"]))
