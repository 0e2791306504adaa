"""Helpers for joins and for inputs that arrive in few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task gets at most, about, when an input is spread.
TASK_ROWS = 200_000


def null_safe_condition(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def spread(df: DataFrame) -> DataFrame:
    """Hash-spread an input on its first column if one task would read far more than
    its share of the rows, so that row-wise work runs on every core.

    The number of partitions doesn't tell: a Parquet file is cut by bytes, but a row
    group has all its rows in one of the pieces. So rows are counted, for which
    Parquet needs only the files' footers. Inputs that lie evenly are returned
    unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sizes = df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    most, rows = sizes.agg(F.max("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not rows or most * cores <= 2 * rows:
        return df
    return df.repartition(max(cores, -(-rows // TASK_ROWS)), *df.columns[:1])
