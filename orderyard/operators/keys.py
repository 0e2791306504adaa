"""Dense, stable surrogate ids at scale.

A global ``row_number()`` needs one partition. Instead the rows are range
partitioned on the natural key and sorted inside each partition, pinned with a
reliable checkpoint (range bounds are sampled, so the layout must not be
recomputed), numbered inside each partition, and shifted by the row counts of
the partitions before them. The per-partition counts have one row per
partition, so broadcasting them is bounded by the partition count, not the data.

The result equals ``start + row_number() over (order by keys nulls first)`` and
does not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _num_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def assign_dense_ids(df: DataFrame, keys: list[str], id_col: str, start=0,
                     num_partitions: int | None = None) -> DataFrame:
    """Add `id_col` numbering rows start+1, start+2, ... in ascending key order, NULLs first.

    Rows are expected to be distinct on `keys`. Every row count takes this one
    path, and no step gathers rows in one place.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    n = num_partitions or _num_partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.checkpoint(eager=True)
    positioned = (ranged
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .withColumn("_part", F.shiftright("_pos", _LOCAL_BITS))
                  .withColumn("_local", F.col("_pos").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the broadcast is bounded by the partition count.
    offsets = (positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_offset"))
    numbered = (positioned.join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_local") + 1).cast("long")))
    return numbered.drop("_pos", "_part", "_local", "_offset")


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest id of a table (0 when it is empty or absent)."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
