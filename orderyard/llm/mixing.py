"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words. The ratio of target to source size
gives every document of the source its whole copies for certain. The words that
are still missing come from one more copy of some documents. Longer documents
are likelier to get it, as they carry more context: each document has an
inclusion chance by its length, documents are ranked by their random odds
divided by their inclusion odds, and the lowest ranks are taken until the
source's words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: A document's chance of one more copy grows with this power of its length; 0 gives all the same chance.
LENGTH_POWER = 0.5
#: Mean number of documents that are ranked together.
SLICE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add `target` to one row per source with (source, source_size, n_docs).

    Sources by code point, null last, take the weights in turn and share all
    words by them. No target exceeds max_copies times its source; what is cut
    off is shared again by weight. That ends with one common level: sources
    whose limit per weight lies under it get their limit, the others the level
    times their weight. Limits are tried in ascending order to find it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "nth")
    all_rows = Window.partitionBy()
    return (
        sizes.withColumn("nth", turn)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("nth") - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * max_copies)
        .withColumn("words_left", F.sum("source_size").over(all_rows) - F.sum("limit").over(by_limit) + F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(all_rows) - F.sum("weight").over(by_limit) + F.col("weight"))
        .withColumn("full", F.col("limit") * F.col("weight_left") <= F.col("words_left") * F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(all_rows)
                              - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(all_rows))
                    / F.expr("nullif(sum(if(full, 0, weight)) over (), 0)"))
        .withColumn("target", F.when(F.col("full"), F.col("limit").cast("double"))
                    .otherwise(F.col("level") * F.col("weight")))
        .select("source", "nth", "source_size", "n_docs", "target"))


def extra_copy_chances(classes: DataFrame, length_power: float = LENGTH_POWER) -> DataFrame:
    """Add `chance`, that a document gets one more copy, to one row per source and length class.

    Takes (nth, length_class, words, n_docs, extra), where `extra` is the number of
    words that the source still needs. Chances are in proportion to a power of the
    length, and the expected words are `extra`. Classes whose chance would pass 1
    are taken whole; these are the longest ones, so they are found from there down.
    """
    source = Window.partitionBy("nth")
    longer = source.orderBy(F.col("length_class").desc()).rowsBetween(Window.unboundedPreceding, -1)
    up_to_here = source.orderBy("length_class").rowsBetween(Window.unboundedPreceding, 0)
    unsure = lambda value: F.sum(F.when(~F.col("certain"), value).otherwise(0)).over(source)
    return (
        classes.withColumn("weight", F.pow(F.lit(2.0), F.col("length_class") * length_power))
        .withColumn("left", F.col("extra") - F.coalesce(F.sum("words").over(longer), F.lit(0)))
        .withColumn("certain", (F.col("words") > 0) & (
            F.col("left") * F.col("weight") >= F.sum(F.col("words") * F.col("weight")).over(up_to_here)))
        .withColumn("words_left", F.col("extra") - F.sum(F.when(F.col("certain"), F.col("words")).otherwise(0)).over(source))
        .withColumn("weighted", unsure(F.col("words") * F.col("weight")))
        .withColumn("chance", F.when(F.col("certain"), 1.0).otherwise(
            F.coalesce(F.col("words_left") * F.col("weight") / F.expr("nullif(weighted, 0)"), F.lit(0.0))))
        .drop("weight", "left", "weighted"))


def mix_sources(docs: DataFrame, seed: int = 17, key: str = "doc_id", text: str = "text", source: str = "source",
                length_power: float = LENGTH_POWER) -> DataFrame:
    """Copies of each document in the mix.

    Columns: the key, size (words), source_size, target, copies (0 to 3). The
    words taken from a source miss its target by less than one document. The
    draw depends on seed, key and text alone, so reruns agree. Null texts have
    no words, null sources form one source, and an empty table gives no rows.
    """
    rows = stored(docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        # 52 bits of the hash, moved off 0 and 1, so that the odds are finite.
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 12) + 0.5) / float(1 << 52)).alias("u"),
        F.monotonically_increasing_id().alias("row")).withColumn("length_class", F.length(F.bin("size"))), "document-words")
    classes = stored(rows.groupBy("source", "length_class").agg(
        F.sum("size").alias("words"), F.count("*").alias("n_docs")), "length-classes")
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n_docs").alias("n_docs"))
    targets = (
        source_targets(sizes).withColumnsRenamed({"source": "of_source", "n_docs": "source_docs"})
        .withColumn("whole", F.floor(F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(0.0))))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))
    chances = extra_copy_chances(
        classes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source"), length_power)
    # Classes that are taken whole, or not at all, have no odds and draw nothing.
    odds = F.when(~F.col("certain") & (F.col("chance") > 0), F.col("chance") / F.greatest(1 - F.col("chance"), F.lit(1e-12)))
    chances = stored(
        chances.withColumn("whole", F.col("whole") + F.col("certain").cast("int")).withColumn("odds", odds)
        .withColumn("drawing", F.collect_list(F.when(F.col("odds").isNotNull(), F.struct("n_docs", "odds")))
                    .over(Window.partitionBy("nth")))
        .select(F.col("source").alias("of_source"), F.col("length_class").alias("of_class"), "nth", "source_size",
                "source_docs", "target", "whole", "words_left", "odds", "drawing"), "copy-chances")
    # Documents expected at or below a rank. It grows with the rank, so its slices follow the rank and are about equal.
    below = F.aggregate("drawing", F.lit(0.0), lambda total, c: total + c["n_docs"] * (
        c["odds"] * F.col("rank") / (1 + c["odds"] * F.col("rank"))))
    ranked = (
        rows.join(chances, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("length_class") == F.col("of_class")))
        .withColumn("rank", F.col("u") / (1 - F.col("u")) / F.col("odds"))
        .withColumn("slice", F.coalesce(
            F.floor(below / SLICE_ROWS), -1 - F.floor(F.col("u") * F.ceil(F.col("source_docs") / SLICE_ROWS))))
        .withColumn("ranked_size", F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)))
    # Slices follow the rank's order within a source, so whole slices are summed first.
    by_slice = Window.partitionBy("nth").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = stored(ranked.groupBy("nth", "slice").agg(F.sum("ranked_size").alias("words")).select(
        "nth", "slice", F.coalesce(F.sum("words").over(by_slice), F.lit(0)).alias("words_before")), "mixing-slices")
    inside = Window.partitionBy("nth", "slice").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, 0)
    drawn = stored(
        ranked.select("nth", "slice", "row", "key", "size", "ranked_size", "source_size", "target", "whole", "words_left", "rank")
        .withColumn("words_to_here", F.sum("ranked_size").over(inside)).join(slices, ["nth", "slice"])
        .withColumn("drawn", F.col("rank").isNotNull()
                    & (F.col("words_before") + F.col("words_to_here") <= F.col("words_left")))
        .select("nth", "row", "key", "size", "source_size", "target", "whole", "words_left", "rank", "drawn"),
        "drawn-documents")
    # The draw stops short of the document that would pass the target. One more document closes most of the gap.
    gap = F.max("words_left") - F.coalesce(F.sum(F.when(F.col("drawn"), F.col("size"))), F.lit(0))
    gaps = stored(drawn.groupBy("nth").agg(gap.alias("gap")), "mixing-gaps")
    miss = F.abs(F.col("gap") - F.col("size"))
    closing = stored(
        drawn.join(gaps, "nth").where(~F.col("drawn") & F.col("rank").isNotNull() & (miss < F.col("gap")))
        .groupBy("nth").agg(F.min(F.struct(miss.alias("miss"), "rank", "row")).alias("best"))
        .select("nth", F.col("best.row").alias("closing")), "closing-documents")
    more = (F.col("drawn") | F.coalesce(F.col("row") == F.col("closing"), F.lit(False))).cast("int")
    return drawn.join(closing, "nth", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("whole") + more).cast("int").alias("copies"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    return mix_sources(read_table(spark, folder, "documents")).withColumn("taken", F.col("size") * F.col("copies"))
