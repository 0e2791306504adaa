"""Contiguous shards of nearly equal bytes, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

SHARDS = 16
#: Rows are summed in blocks of 2**BLOCK_BITS consecutive rows; no window holds more.
BLOCK_BITS = 14


def balanced_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal rows, in table order, to shards that each hold an equal run of the table's bytes.

    Columns: the key, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (0 to shards - 1), slot (place in the shard, from 0 without gaps). A
    document belongs to the shard in which its middle byte lies, so a shard is
    off its share by one document at most. Null texts count as empty; keys may
    be null or repeat; an empty table gives no rows.
    """
    # The row's place in the table: partition in the upper bits, row in the lower ones.
    rows = stored(docs.select(
        F.col(key).alias("key"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        F.monotonically_increasing_id().alias("place")), "document-sizes")
    rows = rows.withColumn("block", F.shiftright("place", BLOCK_BITS))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of documents, so this single ordered pass stays small.
    blocks = rows.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("block").orderBy("place")
    placed = (
        rows.withColumn("end", F.sum("size").over(inside)).withColumn("nth", F.row_number().over(inside) - 1)
        .join(blocks, "block")
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.expr("size div 2") - 1)
        .select("key", "size", "text_crc32", (F.col("rows_before") + F.col("nth")).alias("nth"),
                F.expr(f"int(middle * {shards} div total)").alias("shard")))
    placed = stored(placed, "sharded-documents")
    starts = placed.groupBy("shard").agg(F.min("nth").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(  # one row per shard
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("nth") - F.col("start")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with the law that holds for them."""
    return balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
