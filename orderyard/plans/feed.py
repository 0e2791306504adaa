"""Typing and validation of the raw order and return feeds.

Every input row yields one output row: accepted rows carry typed values,
rejected rows carry only their row number and the reasons they failed. The
check needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderyard.functions.dates import parse_mdy
from orderyard.functions.numbers import parse_discount, parse_money, parse_whole
from orderyard.functions.text import failed_labels, is_blank, too_wide
from orderyard.schemas import FEED_RENAMES, ORDER_FEED_FIELDS, feed_width

TEXT_FIELDS = ["order_id", "ship_mode", "customer_id", "customer_name", "segment",
               "postal_code", "city", "state", "country", "region", "market",
               "product_id", "category", "sub_category", "product_name",
               "order_priority"]
MONEY_FIELDS = ["sales", "profit", "shipping_cost"]

TYPED_FEED_COLUMNS = [
    "row_id", "accepted", "reject_reason", "order_code", "order_date", "ship_date",
    "ship_mode", "customer_code", "customer_name", "segment", "postal_code", "city",
    "state", "country", "region", "market", "product_code", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit",
    "shipping_cost", "order_priority",
]


PARSED = {
    "order_date": lambda c: parse_mdy(c),
    "ship_date": lambda c: parse_mdy(c),
    "quantity": lambda c: parse_whole(c, "int"),
    "discount": lambda c: parse_discount(c),
    "sales": lambda c: parse_money(c),
    "profit": lambda c: parse_money(c),
    "shipping_cost": lambda c: parse_money(c),
}
MEASURE_TYPES = {"quantity": "int", "discount": "decimal(5,2)", "sales": "decimal(12,2)",
                 "profit": "decimal(12,2)", "shipping_cost": "decimal(12,2)"}


def _checks() -> list[tuple[Column, str]]:
    checks = []
    for code in ("order_id", "customer_id", "product_id"):
        checks.append((F.col(f"_b_{code}"), f"blank {FEED_RENAMES[code]}"))
    for d in ("order_date", "ship_date"):
        checks.append((F.col(f"_b_{d}"), f"blank {d}"))
        checks.append((~F.col(f"_b_{d}") & F.col(f"_p_{d}").isNull(), f"bad {d}"))
    for m in MONEY_FIELDS + ["quantity", "discount"]:
        checks.append((~F.col(f"_b_{m}") & F.col(f"_p_{m}").isNull(), f"bad {m}"))
    for name in ORDER_FEED_FIELDS[1:]:
        checks.append((~F.col(f"_b_{name}") & too_wide(F.col(name), feed_width(name)),
                       f"too wide {FEED_RENAMES.get(name, name)}"))
    return checks


def failed_any(checks: list[tuple[Column, str]]) -> Column:
    """True when any check fails; evaluation stops at the first failure."""
    out = None
    for cond, _ in checks:
        out = cond if out is None else out | cond
    return out


def type_order_feed(raw: DataFrame) -> DataFrame:
    """One typed row per feed row, with `accepted` and `reject_reason`.

    Blank text becomes NULL and other text stays exact. Dates are month/day/year
    and must exist; money drops '$' and ',' and rounds half up to cents; quantity
    is digits; discount rounds half up to 4 places, then 2; blank measures are 0.
    Rows with a blank code or date, a malformed or oversized number, or text
    wider than its column are rejected.

    Three stacked projections: blank flags and parsed values are computed once,
    then the reasons read them, then the output.
    """
    fields = ORDER_FEED_FIELDS[1:]
    flagged = raw.select(
        "row_id", *fields,
        *[is_blank(F.col(f)).alias(f"_b_{f}") for f in fields],
        *[parse(F.col(f)).alias(f"_p_{f}") for f, parse in PARSED.items()],
    )
    values = flagged.select(
        "row_id",
        *[F.when(~F.col(f"_b_{f}"), F.col(f)).alias(FEED_RENAMES.get(f, f)) for f in TEXT_FIELDS],
        F.col("_p_order_date").alias("order_date"), F.col("_p_ship_date").alias("ship_date"),
        *[F.when(F.col(f"_b_{m}"), F.lit(0).cast(t)).otherwise(F.col(f"_p_{m}")).alias(m)
          for m, t in MEASURE_TYPES.items()],
        failed_any(_checks()).alias("_failed"),
        # The reason text is built only for the few rejected rows.
        F.when(failed_any(_checks()), failed_labels(_checks())).alias("_reasons"),
    )
    accepted = ~F.col("_failed")
    keep = [c for c in TYPED_FEED_COLUMNS if c not in ("row_id", "accepted", "reject_reason")]
    return values.select(
        "row_id",
        accepted.alias("accepted"),
        F.when(~accepted, F.col("_reasons")).alias("reject_reason"),
        *[F.when(accepted, F.col(c)).alias(c) for c in keep],
    )


RETURNED_VALUES = ["Y", "YES", "TRUE", "T", "RETURNED"]  # flags meaning "returned", after trim and upper-case


def returned_order_codes(returns: DataFrame) -> DataFrame:
    """Distinct order codes that some return row marks as returned."""
    flag = F.upper(F.trim(F.col("returned")))
    return (returns.filter(flag.isin(RETURNED_VALUES) & F.col("order_id").isNotNull())
            .select(F.col("order_id").alias("order_code")).distinct())
