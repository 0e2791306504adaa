"""Input tables: one Parquet dataset per table inside a folder."""

from pyspark.sql import DataFrame, SparkSession

from orderyard.schemas import ORDER_FEED_FIELDS, ORDER_FEED_SCHEMA, RETURN_FEED_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order feed with its fixed 25-column schema (row number plus 24 text fields)."""
    df = read_table(spark, folder, "order_feed")
    return df.select([df[name].cast(field.dataType).alias(name)
                      for name, field in zip(ORDER_FEED_FIELDS, ORDER_FEED_SCHEMA.fields)])


def read_return_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw return feed with its fixed three text columns."""
    df = read_table(spark, folder, "return_feed")
    return df.select([df[f.name].cast("string").alias(f.name) for f in RETURN_FEED_SCHEMA.fields])
