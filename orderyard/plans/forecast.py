"""Monthly sales per market carried on into the next months: a level, a steady growth and a season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AHEAD = 12
#: How strongly months of the year are held near each other, counted in years of history.
SEASON_PRIOR = 4.0


def carried_on(history: np.ndarray, first_month: int, ahead: int = AHEAD) -> np.ndarray:
    """The next `ahead` values of a monthly history whose first value belongs to `first_month` (0 for January).

    Growth and season multiply the level, so they are fitted by least squares to logarithms.
    """
    months = np.arange(len(history) + ahead)
    season = np.eye(12)[(months + first_month) % 12]
    inputs = np.column_stack([np.ones(len(months)), months / 12, season])
    known = inputs[:len(history)]
    prior = np.diag([1e-9, 1e-3, *[SEASON_PRIOR] * 12])
    weights = np.linalg.solve(known.T @ known + prior, known.T @ np.log1p(np.maximum(history, 0)))
    return np.expm1(inputs[len(history):] @ weights)


def monthly_history(orders: DataFrame, lines: DataFrame, geos: DataFrame) -> DataFrame:
    """Sales per market and month, months without sales included between a market's first and the last of all."""
    sold = lines.groupBy("order_id").agg(F.sum("sales").alias("sales")).join(orders.select("order_id", "order_date", "geo_id"), "order_id")
    monthly = (sold.groupBy("geo_id", F.trunc("order_date", "MM").alias("month")).agg(F.sum("sales").alias("sales"))
               .join(geos.select("geo_id", "market"), "geo_id").groupBy("market", "month").agg(F.sum("sales").alias("sales")))
    last = monthly.withColumn("last", F.max("month").over(Window.partitionBy()))  # a row per market and month by now
    every = last.groupBy("market").agg(F.min("month").alias("first"), F.max("last").alias("last")).select(
        F.col("market").alias("of"), F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("at"))
    return every.join(monthly, F.col("of").eqNullSafe(F.col("market")) & (F.col("at") == F.col("month")), "left").select(
        F.col("of").alias("market"), F.col("at").alias("month"), F.coalesce("sales", F.lit(0)).cast("double").alias("sales"))


def forecast_monthly_sales(history: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Each market's last `ahead` months forecast from the months before them, then the `ahead` months to come.

    `sales` holds what was sold in the months held back and is NULL for those to
    come, so the first part tells how far the second can be trusted. A market with
    less than two years before the months held back has only forecasts to come.
    """
    def fit(key: tuple, market: pd.DataFrame) -> pd.DataFrame:
        market = market.sort_values("month")
        sales, months = market["sales"].to_numpy(), pd.to_datetime(market["month"])
        parts = []
        for known in ([len(sales) - ahead] if len(sales) >= ahead + 24 else []) + [len(sales)]:
            at = pd.date_range(months.iloc[0] + pd.DateOffset(months=known), periods=ahead, freq="MS")
            actual = sales[known:] if known < len(sales) else np.full(ahead, np.nan)
            parts.append(pd.DataFrame({"market": pd.Series([key[0]] * ahead, dtype=object), "month": at.date, "sales": actual,
                                       "forecast": carried_on(sales[:known], months.iloc[0].month - 1, ahead)}))
        return pd.concat(parts)

    # A market has one row per month, whatever its number of orders.
    return history.groupBy("market").applyInPandas(fit, "market string, month date, sales double, forecast double").withColumn(
        "sales", F.nanvl("sales", F.lit(None).cast("double")))
