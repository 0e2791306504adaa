"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks. Equal blocks get one integer name; then
adjacent names are paired, and equal pairs get one name again, until each
document is left with a single name. Two documents share block count and name
exactly when their texts are equal: names come from comparing contents, and a
hash only routes rows to the name that was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

BLOCK_CHARS = 4096


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """(row, pos, n_blocks, at, name): the name of a block is the smallest place that holds its content."""
    first = blocks.groupBy("block").agg(F.min("at").alias("name"))
    names = stored(first.select(F.xxhash64("block").alias("hash"), "name"), "block-names")
    places = blocks.select("row", "pos", "n_blocks", "at", "block")
    if names.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        return places.withColumn("hash", F.xxhash64("block")).drop("block").join(names, "hash").drop("hash")
    # Different blocks have the same 64-bit hash: look names up by the contents themselves.
    return places.join(first, "block").drop("block")


def _name_pairs(level: DataFrame) -> DataFrame:
    """One level up: neighbours become one place, named by the smallest place with the same two names."""
    pairs = stored(
        level.groupBy("row", F.shiftright("pos", 1).alias("pos")).agg(
            F.first("n_blocks").alias("n_blocks"), F.min("at").alias("at"),
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")),
        "block-pairs")
    names = stored(pairs.groupBy("left", "right").agg(F.min("at").alias("name")), "pair-names")
    return pairs.join(names, ["left", "right"]).drop("left", "right")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts: one row per input row, copies included.

    Columns: the key, keep_key (smallest key of the group), group_size, kept,
    text_sha256 (of the single-spaced text). Null and empty texts are equal to
    each other. Null keys sort last; of rows that tie on the smallest key, one
    is kept. No other column of the input is read, so their names don't matter.
    """
    spark = docs.sparkSession
    clean = docs.select(F.col(key).alias("key"), single_spaced(F.col(text)).alias("clean"))
    cut = F.when(F.col("clean") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("clean", F.lit(f"(?s)(.{{1,{BLOCK_CHARS}}})"), F.lit(1)))
    blocks = stored(
        clean.select("key", F.sha2("clean", 256).alias("sha"), cut.alias("blocks"),
                     F.monotonically_increasing_id().alias("row"))
        .select("row", F.size("blocks").alias("n_blocks"), "key", "sha", F.posexplode("blocks").alias("pos", "block"))
        .select("row", "n_blocks", "pos", "block", F.monotonically_increasing_id().alias("at"),
                F.when(F.col("pos") == 0, F.col("key")).alias("key"),
                F.when(F.col("pos") == 0, F.col("sha")).alias("sha")), "text-blocks")
    level = stored(_name_blocks(blocks), "named-blocks")
    done = level.where("n_blocks = 1")
    longest = level.agg(F.max("n_blocks")).first()[0] or 1
    level, width = level.where("n_blocks > 1"), 1
    while width < longest:
        width *= 2
        level = stored(_name_pairs(level), "named-pairs")
        done = done.unionByName(level.where((F.col("n_blocks") <= width) & (F.col("n_blocks") > width // 2)))
        level = level.where(F.col("n_blocks") > width)
    rows = stored(
        blocks.where("pos = 0").select("row", "key", "sha")
        .join(done.select("row", "n_blocks", "name"), "row"), "text-names")
    groups = stored(
        rows.groupBy("n_blocks", "name").agg(
            F.min(F.struct(F.col("key").isNull().alias("last"), "key", "row")).alias("first"),
            F.count("*").alias("group_size")), "text-groups")
    return rows.join(groups, ["n_blocks", "name"]).select(
        F.col("key").alias(key), F.col("first.key").alias("keep_key"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def mark_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("keep_key", "keep_id")
