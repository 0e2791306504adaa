"""Chances of returns: held-out orders that the fit never saw, and odd orders."""

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F
from orderyard.plans import return_risk


def made_up_orders(spark, count: int):
    """Orders made up for the test: deep discounts and one ship mode bring more returns."""
    rows = spark.range(count).select(
        F.concat(F.lit("T-"), "id").alias("order_code"), (F.rand(1) * 0.8).alias("largest_discount"),
        F.when(F.rand(2) < 0.3, "Slow").otherwise("Fast").alias("ship_mode_name"), F.rand(3).alias("draw"))
    odds = 6 * F.col("largest_discount") + F.when(F.col("ship_mode_name") == "Slow", 1.5).otherwise(0) - 4.5
    given = {"largest_discount", "ship_mode_name"}
    return rows.select("order_code", (F.col("draw") < 1 / (1 + F.exp(-odds))).alias("returned"), *given,
                       *[F.lit(1.0).alias(a) for a in return_risk.AMOUNTS if a not in given],
                       *[F.lit("").alias(k) for k in return_risk.KINDS if k not in given])


def log_loss(returned: np.ndarray, chance) -> float:
    return -np.mean(np.where(returned, np.log(chance), np.log(1 - chance)))


def test_chances_beat_the_base_rate_on_orders_never_seen(spark):
    traits = made_up_orders(spark, 8000)
    rows = return_risk.return_chances(traits, return_risk.fit_return_risk(traits)).toPandas()
    held, seen = rows[rows["held_out"]], rows[~rows["held_out"]]
    assert 1300 < len(held) < 1900
    assert log_loss(held["returned"], held["return_chance"]) < 0.9 * log_loss(held["returned"], seen["returned"].mean())
    assert abs(held["return_chance"].mean() - held["returned"].mean()) < 0.03


def test_flags_of_held_out_orders_have_no_say(spark):
    traits = made_up_orders(spark, 500)
    turned = traits.withColumn("returned", F.col("returned") != return_risk.held_out())
    chances = [{r["order_code"]: round(r["return_chance"], 9) for r in return_risk.return_chances(
        traits, return_risk.fit_return_risk(t)).collect()} for t in (traits, turned)]
    assert chances[0] == chances[1]


def test_without_orders_or_without_returns(spark):
    none = made_up_orders(spark, 0)
    assert return_risk.fit_return_risk(none) is None
    kept = made_up_orders(spark, 50).withColumn("returned", F.lit(False))
    assert all(r["return_chance"] < 0.01 for r in return_risk.return_chances(kept, return_risk.fit_return_risk(kept)).collect())
