"""Which sources of a language use other words than the rest, and which words set them apart.

Each language keeps the terms of enough documents. An index by term lists how
often each source uses it. A source is then compared with all others at once, as
in Gustavson's row-wise matrix product: its terms are looked up in the index, and
what each entry adds is scattered into a dense row with one place per source. So
no pair of index entries becomes a row of its own. Sources that lack a term have
a small frequency for it all the same; that part is added from sorted sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

MIN_DOCS = 30
TOP_TERMS = 50
#: Added to each count, so that no frequency is zero; frequencies are whole numbers of a part in SCALE.
ADDED, SCALE = 5, 1_000_000_000
#: Runs of ASCII letters and of all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Different terms that a worker counts before it hands them on.
COUNTED_TERMS = 500_000
#: Index entries that one task compares at least, and sources whose rows it adds up at most.
BUCKET_ENTRIES, BLOCK_SOURCES = 50_000, 512


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; the term '' stands for the source itself."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            terms = [b"", *uses]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *uses.values()], pa.int64()),
                 pa.array([0, *map(docs.__getitem__, uses)], pa.int64())],
                ["lang", "source", "term", "uses", "docs"])

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for row, group in enumerate(zip(langs, sources)):
            uses, docs = counts.setdefault(group, (Counter(), Counter()))
            terms = TERM.findall(batch.column(2)[row].as_py().lower())  # bytes: A-Z only
            held -= len(uses)
            uses.update(terms)
            docs.update(set(terms))
            held += len(uses)
            if held >= COUNTED_TERMS:
                yield from counted()
                counts, held = {}, 0
    yield from counted()


def _frequency(uses: str, total: str) -> Column:
    """The smoothed share of a term among `total` uses of `terms` terms; exact at any size."""
    return F.expr(f"1 + cast({uses} + {ADDED} as decimal(20, 0)) * {SCALE} div nullif({total} + {ADDED} * terms, 0)").cast("long")


def _compare(key: tuple, entries: pa.Table, sources: pa.Table) -> pa.Table:
    """What some terms of a language add to the distances between a block of its sources and all sources."""
    lang, _, block = (k.as_py() for k in key)
    missing = sources.sort_by("nth")["missing"].to_numpy()
    _, term = np.unique(entries["term"].to_numpy(), return_inverse=True)
    order = np.argsort(term, kind="stable")
    term, nth, share = term[order], entries["nth"].to_numpy()[order], entries["share"].to_numpy()[order]
    begin = np.searchsorted(term, np.arange(term[-1] + 2 if len(term) else 1))
    terms = len(begin) - 1
    by_source = np.argsort(nth, kind="stable")
    edges = np.searchsorted(nth[by_source], np.arange(len(missing) + 1))
    out = []
    for a in range(block * BLOCK_SOURCES, min((block + 1) * BLOCK_SOURCES, len(missing))):
        at = by_source[edges[a]:edges[a + 1]]
        mine, neither = share[at], np.abs(missing[a] - missing)
        # Against sources that lack the term: sums on both sides of their frequency.
        ascending = np.sort(mine)
        upto, below = np.concatenate([[0], np.cumsum(ascending)]), np.searchsorted(ascending, missing)
        alone = missing * (2 * below - len(mine)) + upto[-1] - 2 * upto[below] - len(mine) * neither
        # Against sources that have it: all their entries of these terms, scattered into one dense row.
        first, last = begin[term[at]], begin[term[at] + 1]
        size = last - first
        entry = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        peer, theirs, own = nth[entry], share[entry], np.repeat(mine, size)
        shared = np.zeros(len(missing), np.int64)
        np.add.at(shared, peer, np.abs(own - theirs) - np.abs(own - missing[peer]) - np.abs(missing[a] - theirs) + neither[peer])
        everyone, this = np.arange(len(missing)), np.full(len(missing), a)
        out += [(this, everyone, shared + alone + terms * neither), (everyone, this, alone)]
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table({"lang": pa.array([lang] * len(columns[0]), pa.string()), **dict(zip(("a", "b", "value"), columns))})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every language and source of the documents.

    Part 'pair' lists the other sources of the language by the sum of absolute
    differences between term frequencies; part 'term' lists the top_terms terms
    that the source uses more than its language does. Equal values rank by item
    in byte order. Null texts, languages and sources count as ''. A language
    whose terms are all rare has distances of 0 and no terms; an empty table
    gives no rows.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)]
    counted = docs.select(names[0].alias("lang"), names[1].alias("source"), names[2].cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, uses long, docs long")
    # One shuffle by term serves both sums.
    index = stored(
        counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"),
                                     F.collect_list(F.struct("source", "uses")).alias("entries"))
        .where((F.col("docs") >= min_docs) | (F.col("term") == "")), "term-index")
    kept = index.where("term != ''")
    numbered = kept.select("lang", "term", F.monotonically_increasing_id().alias("term_row"), F.col("uses").alias("lang_uses"), "entries")
    entries = numbered.select("lang", "term", "term_row", "lang_uses", F.inline("entries"))
    totals = entries.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    found = index.where("term = ''").select("lang", F.inline("entries")).drop("uses")
    sources = stored(
        found.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("missing", F.coalesce(_frequency("0", "total"), F.lit(0))), "compared-sources")

    shares = entries.join(sources, ["lang", "source"]).withColumn("share", _frequency("uses", "total"))
    most = (sources.agg(F.max("nth")).first()[0] or 0) + 1
    size = kept.agg(F.sum(F.size("entries"))).first()[0] or 0
    buckets, blocks = -(-size // max(BUCKET_ENTRIES, most * most)) or 1, -(-most // BLOCK_SOURCES)
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    left = shares.select("lang", F.pmod(F.hash("term_row"), F.lit(buckets)).alias("bucket"), F.col("term_row").alias("term"),
                         "nth", "share", every_block)
    right = sources.select(F.col("lang").alias("lang"), F.col("nth").alias("nth"), F.col("missing").alias("missing"),
                           F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")).select("*", every_block)
    key = ["lang", "bucket", "block"]
    sums = (left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_compare, "lang string, a long, b long, value long")
            .where("a != b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    numbers = sources.select("lang", "nth", "source")
    pairs = (sums.join(numbers.withColumnRenamed("nth", "a"), ["lang", "a"])
             .join(numbers.select("lang", F.col("nth").alias("b"), F.col("source").alias("item")), ["lang", "b"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.withColumn("value", F.col("share") - _frequency("lang_uses", "lang_total")).where("uses > 0 AND value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(read_table(spark, folder, "documents"))
