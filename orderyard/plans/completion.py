"""Dimension rows that facts name but the star lacks: which they are, and how the model supplies them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderyard.functions.text import blank_to_null
from orderyard.operators.keys import assign_dense_ids, max_id

ADDRESS_KEY = ["region", "country", "state", "city", "postal_code", "market"]


def _equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """All columns equal, NULL to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def missing_dimension_keys(resolved: DataFrame, extracts: dict[str, DataFrame]) -> DataFrame:
    """Keys that staged facts name and no dimension row has, with the facts and sales that each keeps out.

    `extracts` gives the raw customer, product and address extracts. A key that is
    in its extract was rejected on the way to the dimension; others are unknown.
    """
    parts = []
    for dimension, key in (("customer", ["customer_code"]), ("product", ["product_code"]), ("address", ADDRESS_KEY)):
        facts = resolved.where(F.col(f"{dimension}_id").isNull()).groupBy(*key).agg(
            F.count(F.lit(1)).alias("line_count"), F.sum("sales").cast("decimal(22,2)").alias("sales"))
        delivered = extracts[dimension].select(*[blank_to_null(F.col(c)).alias(c) for c in key]).distinct()
        cause = F.when(F.col("delivered"), "rejected").otherwise("unknown")
        known = delivered.withColumn("delivered", F.lit(True))
        names = {c: facts[c] for c in key}
        names = names if dimension == "address" else {"code": facts[key[0]]}
        parts.append(facts.join(known, _equal(facts, known, key), "left").select(
            F.lit(dimension).alias("dimension"),
            *[names.get(c, F.lit(None).cast("string")).alias(c) for c in ["code", *ADDRESS_KEY]],
            cause.alias("cause"), "line_count", "sales"))
    return reduce(DataFrame.unionByName, parts)


def complete_dimension(dimension: DataFrame, offered: DataFrame, key: list[str], required: list[str], widths: dict[str, int]) -> DataFrame:
    """The dimension with the offered rows whose key it lacks, under new ids above its largest.

    Offered rows must have all required texts and fit the columns' widths; rows
    that the dimension holds stay as they are.
    """
    id_col = dimension.columns[0]
    fits = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]
                  + [F.coalesce(F.char_length(c) <= width, F.lit(True)) for c, width in widths.items()])
    new = offered.where(fits).drop(id_col)
    new = new.join(dimension, _equal(new, dimension, key), "left_anti")
    return dimension.unionByName(assign_dense_ids(new, key, id_col, max_id(dimension, id_col)).select(*dimension.columns))
