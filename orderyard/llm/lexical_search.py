"""Ranked search for texts that share terms with given items, over every document.

The documents' terms form a grid: a row per searched term, a column per document,
and in each cell the score that the term adds. A K2-treap keeps it as a quadtree
whose cells hold the largest score below them; empty cells are not stored. For
an item, the paths of all its terms go down together, one range of documents at
a time. The sum of their largest scores bounds what any document of the range can
reach, so the best ranges are opened first and most are never looked into.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

RESULTS = 10
#: Runs of ASCII letters and digits and of all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of item texts that are searched for in one pass over the documents; this bounds what each worker gets.
ITEM_BYTES = 8 << 20
#: Documents and their cells that one treap holds at most, but for a single document.
TREE_DOCS, TREE_CELLS = 1 << 15, 1 << 22
#: Ranges of 2 ** LEAF_LEVELS documents are scored at once.
LEAF_LEVELS = 6


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """Each of the lower 32 bits moved to twice its place."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTreap:
    """Quadtree over (term, document) cells with the largest score of each quadrant."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray):
        self.height = max(int(max(terms.max(), docs.max())).bit_length(), 1)
        codes = (_spread_bits(terms) << np.uint64(1)) | _spread_bits(docs)
        order = np.argsort(codes)
        codes, best = codes[order], scores[order]
        self.best, self.children = [best], []
        for _ in range(self.height):
            quadrant, parents = (codes & np.uint64(3)).astype(np.int64), codes >> np.uint64(2)
            first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
            children = np.full((len(first), 4), -1, np.int32)
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
            children[parent, quadrant] = np.arange(len(codes))
            codes, best = parents[first], np.maximum.reduceat(best, first)
            self.children.append(children)
            self.best.append(best)
        self.best.reverse()
        self.children.reverse()

    def _below(self, level: int, terms: np.ndarray, cells: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The terms' cells one level down, in the lower (0) or upper (1) half of the documents."""
        down = self.children[level][cells, (terms >> (self.height - 1 - level) & 1) * 2 + side]
        there = down >= 0
        return terms[there], down[there]

    def search(self, terms: np.ndarray, count: int) -> list[tuple[int, int]]:
        """The `count` documents with the highest sums over the terms, as (score, document); equal ones by document."""
        terms = terms[terms >> self.height == 0]  # the others lie outside the grid
        found: list[tuple[int, int]] = []
        # Ranges wait by bound, then by first document, so documents come out in their final order.
        waiting = [(-int(self.best[0][0]) * len(terms), 0, 0, terms, np.zeros(len(terms), np.int64))]
        least: list[int] = []
        while waiting and len(found) < count:
            bound, doc, level, terms, cells = heapq.heappop(waiting)
            if level == self.height:
                found.append((-bound, doc))
            elif self.height - level <= LEAF_LEVELS:
                for at, score in zip(*self._scores(level, terms, cells, doc)):
                    if len(least) < count or score >= least[0]:
                        (heapq.heappush if len(least) < count else heapq.heappushpop)(least, score)
                        heapq.heappush(waiting, (-score, at, self.height, terms, cells))
            else:
                for side in (0, 1):
                    own, down = self._below(level, terms, cells, side)
                    most = int(self.best[level + 1][down].sum())
                    if most > 0 and (len(least) < count or most >= least[0]):
                        first = doc + (side << (self.height - 1 - level))
                        heapq.heappush(waiting, (-most, first, level + 1, own, down))
        return found

    def _scores(self, level: int, terms: np.ndarray, cells: np.ndarray, first: int) -> tuple[list[int], list[int]]:
        """All documents of a range with a score above 0."""
        docs = np.zeros(len(terms), np.int64)
        for at in range(level, self.height):
            lower, upper = ((terms >> (self.height - 1 - at) & 1) * 2 + side for side in (0, 1))
            down = np.concatenate([self.children[at][cells, lower], self.children[at][cells, upper]])
            there = down >= 0
            docs = np.concatenate([docs * 2, docs * 2 + 1])[there]
            terms, cells = np.concatenate([terms, terms])[there], down[there]
        sums = np.zeros(1 << (self.height - level), np.int64)
        np.add.at(sums, docs, self.best[self.height][cells])
        hit = np.flatnonzero(sums)
        return (hit + first).tolist(), sums[hit].tolist()


def _matches(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Every document with a term: its number of terms, and which of the vocabulary it holds how often."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, ends, terms, uses = [], [], [0], [], []
            for row in range(batch.num_rows):
                words = TERM.findall((batch.column(1)[row].as_py() or b"").lower())  # bytes: A-Z only
                if words:
                    held = Counter(filter(None, map(vocabulary.get, words)))
                    terms.extend(held)
                    uses.extend(held.values())
                    rows.append(row)
                    lengths.append(len(words))
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, kind))
                     for x, kind in ((terms, pa.int32()), (uses, pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()), *lists],
                ["key", "length", "terms", "uses"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("uses", T.ArrayType(T.LongType()))])
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text")).mapInArrow(match, schema)


def _search(matches: DataFrame, weights: np.ndarray, items: list[np.ndarray], count: int) -> DataFrame:
    """The best documents of each item in every part of the table, as (item's place in the list, key, score)."""
    # Terms of like weight lie side by side in the treap, so that bounds are close.
    row_of = np.argsort(np.argsort(weights, kind="stable"), kind="stable")
    wanted = [row_of[terms] for terms in items]

    def searched(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        table = table.take(pc.sort_indices(table, [("key", "ascending")]))  # null keys last
        terms, uses = (table[c].combine_chunks() for c in ("terms", "uses"))
        size = pc.list_value_length(terms).to_numpy()
        terms, uses = terms.flatten().to_numpy(), uses.flatten().to_numpy()
        brake = np.repeat(table["brake"].to_numpy(), size)
        scores = weights[terms] * (1_000_000_000 * uses // (1000 * uses + 8 * brake))
        some = scores > 0
        found = []
        if some.any():
            treap = ImpactTreap(row_of[terms[some]], np.repeat(np.arange(len(table)), size)[some], scores[some])
            found = [(n, doc, score) for n, rows in enumerate(wanted) if len(rows) for score, doc in treap.search(rows, count)]
        item, docs, score = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), table["key"].combine_chunks().take(pa.array(docs, pa.int64())), pa.array(score, pa.int64())],
            ["item", "key", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, docs, cells = [], 0, 0
        for batch in batches:
            size = len(batch.column("terms").flatten())
            if parts and (docs + batch.num_rows > TREE_DOCS or cells + size > TREE_CELLS):
                yield searched(parts)
                parts, docs, cells = [], 0, 0
            parts.append(batch)
            docs, cells = docs + batch.num_rows, cells + size
        if docs:
            yield searched(parts)

    return matches.mapInArrow(search, T.StructType([
        T.StructField("item", T.IntegerType()), T.StructField("key", matches.schema["key"].dataType),
        T.StructField("score", T.LongType())]))


def _item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """The items as (key, distinct terms), in blocks of bounded size."""
    block, size = [], 0
    for item, words in items.select(F.col(key), F.col(text).cast("string").cast("binary")).toLocalIterator():
        if block and size + len(words or b"") > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((item, set(TERM.findall(bytes(words or b"").lower()))))
        size += len(words or b"")
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, count: int = RESULTS, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The `count` best documents of every item, as rows (item_key, rank, key, score).

    Rare terms weigh more, repeats of a term in a document add less and less, and
    long documents count less. Scores are whole numbers; documents without a common
    term are left out, and equal scores rank by key, null keys last. Null and empty
    texts match nothing. Items with the same key are searched for one by one, each
    with ranks from 1. Without items or documents there are no rows.

    Items are searched for in blocks of ITEM_BYTES, with one pass over the documents each.
    """
    spark, item_kind = docs.sparkSession, items.schema[item_key].dataType
    results = spark.createDataFrame([], T.StructType([
        T.StructField(item_key, item_kind), T.StructField("rank", T.IntegerType()),
        T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.LongType())]))
    for block in _item_blocks(items, item_key, item_text):
        # Terms count from 1, as 0 would pass for a term that no item has.
        vocabulary = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in block))), start=1)}
        matches = stored(_matches(docs, vocabulary, key, text), "matched-terms")
        total = matches.agg(F.count("*").alias("docs"), F.sum("length").alias("terms")).first()
        if not total["docs"]:
            break
        holding = np.zeros(len(vocabulary) + 1, np.int64)
        for term, n in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the block's terms at most
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(n) + 1))) for n in holding])
        # How much a long document slows the growth of its scores.
        brake = F.expr(f"10 + cast(90 * length as decimal(20, 0)) * {total['docs']} div {total['terms']}").cast("long")
        found = _search(matches.where(F.size("terms") > 0).select("key", brake.alias("brake"), "terms", "uses"), weights,
                        [np.array([vocabulary[term] for term in terms], np.int64) for _, terms in block], count)
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
        names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(block)],
                                      T.StructType([T.StructField("item", T.IntegerType()), T.StructField("name", item_kind)]))
        results = results.union(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
                                .join(names, "item").select("name", "rank", "key", "score"))
    return results


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
