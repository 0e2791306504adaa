"""The chance that an order comes back, learnt from the orders whose return flags are known."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderyard.plans.normalize import Model

AMOUNTS = ["line_count", "log_sales", "largest_discount", "loss_share", "shipping_share", "days_waited"]
KINDS = ["ship_mode_name", "segment_name", "market", "order_priority", "order_month"]
#: Slots that names and amounts are hashed to. It bounds the model, whatever values the feed brings.
SLOTS = 1 << 12
#: One order in so many is never learnt from.
HELD_OUT_ONE_IN = 5


def order_traits(model: Model) -> DataFrame:
    """What is known of each order once it is shipped, and whether it was returned.

    Lines are summed up per order before anything is joined. An order without
    lines has amounts of zero, and a missing name is a kind of its own.
    """
    sales = F.sum("sales").cast("double")

    def of_sales(part: Column) -> Column:
        """Between -1 and 1, also where sales are next to nothing."""
        part = part.cast("double")
        return F.try_divide(part, F.abs(sales) + F.abs(part))

    lines = model.order_product.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("line_count"), F.log1p(F.greatest(sales, F.lit(0.0))).alias("log_sales"),
        F.max("discount").cast("double").alias("largest_discount"),
        of_sales(F.sum(F.greatest(-F.col("profit"), F.lit(0)))).alias("loss_share"),
        of_sales(F.sum("shipping_cost")).alias("shipping_share"))
    customers = model.customer.select("customer_id", "segment_id").join(
        model.segment.select("segment_id", "segment_name"), "segment_id", "left").drop("segment_id")
    flags = model.returns.select("order_id", (F.col("returned_flag") == "Y").alias("returned"))
    orders = (model.order.join(lines, "order_id", "left").join(flags, "order_id", "left")
              .join(model.ship_mode.select("ship_mode_id", "ship_mode_name"), "ship_mode_id", "left")
              .join(model.geo.select("geo_id", "market"), "geo_id", "left").join(customers, "customer_id", "left")
              .withColumn("days_waited", F.datediff("ship_date", "order_date"))
              .withColumn("order_month", F.month("order_date")))
    return orders.select("order_code", F.coalesce("returned", F.lit(False)).alias("returned"),
                         *[F.coalesce(F.col(a).cast("double"), F.lit(0.0)).alias(a) for a in AMOUNTS],
                         *[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in KINDS])


def held_out() -> Column:
    """Whether an order is kept from the fit; its code decides, so every run keeps the same ones."""
    return F.crc32("order_code") % HELD_OUT_ONE_IN == 0


def fit_return_risk(traits: DataFrame) -> PipelineModel | None:
    """Logistic regression over the orders that aren't held out; None if there are none."""
    known = traits.where(~held_out()).withColumn("label", F.col("returned").cast("double"))
    if known.isEmpty():
        return None
    hashed = FeatureHasher(inputCols=AMOUNTS + KINDS, outputCol="traits", numFeatures=SLOTS)
    return Pipeline(stages=[hashed, LogisticRegression(featuresCol="traits", regParam=0.001, maxIter=50)]).fit(known)


def return_chances(traits: DataFrame, risk: PipelineModel) -> DataFrame:
    """Each order with its chance of being returned; `held_out` ones show how far the chances can be trusted."""
    return risk.transform(traits).select(
        "order_code", "returned", held_out().alias("held_out"), vector_to_array("probability")[1].alias("return_chance"))


def predict_order_returns(traits: DataFrame) -> DataFrame:
    """Every order's chance of being returned, beside its return flag.

    The traits are read for the fit and again for the chances, so they should be stored.
    """
    risk = fit_return_risk(traits)
    if risk is None:
        return traits.select("order_code", "returned", held_out().alias("held_out"), F.lit(None).cast("double").alias("return_chance"))
    return return_chances(traits, risk)
