"""Last-wins and first-wins picks per key.

``max``/``min`` over a struct of the order column and the wanted ones are ordinary
aggregates, so Spark combines them map-side before the shuffle: a hot key is
reduced to one row per input partition before it moves. Spark sorts the rows for
such an aggregate. Where many rows hold the same values, `equal_rows_once` comes
first: it groups by plain values, which are hashed, and leaves few rows to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_rows_once(df: DataFrame, columns: list[str], order_col: str = "row_id", agg=F.max) -> DataFrame:
    """Rows with equal `columns` as one, holding their highest `order_col` (their lowest with F.min)."""
    return df.groupBy(*columns).agg(agg(order_col).alias(order_col))


def _pick(df: DataFrame, keys: list[str], cols: list[str], order_col: str, agg) -> DataFrame:
    keep = [c for c in cols if c not in keys and c != order_col]
    # Ties on the order column are broken on the other values, so the pick never
    # depends on row arrival. Each value moves once, not again as part of a sort key.
    picked = df.groupBy(*keys).agg(agg(F.struct(order_col, *keep)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in keep + [order_col]])


def latest_by(df: DataFrame, keys: list[str], cols: list[str], order_col: str = "row_id") -> DataFrame:
    """One row per key holding `cols` from the row with the highest `order_col`."""
    return _pick(df, keys, cols, order_col, F.max)


def earliest_by(df: DataFrame, keys: list[str], cols: list[str], order_col: str = "row_id") -> DataFrame:
    """One row per key holding `cols` from the row with the lowest `order_col`."""
    return _pick(df, keys, cols, order_col, F.min)
