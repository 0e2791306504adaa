"""Jaccard join of documents on word shingles with signature trees.

A document's signature is a bitmap of its shingles. Signatures are gathered into
trees whose nodes hold the OR of the bitmaps below and the range of set sizes.
Two trees, or a tree and itself, are traversed together, and a pair of nodes is
left out when even the largest overlap that its bitmaps and sizes allow is too
small. What remains is verified on the sets themselves.

The shingles of a set are dealt into buckets by their hash. Two similar sets
differ in a bounded number of shingles, and so in at most as many buckets. Of one
bucket more than that, at least one is equal in both. Documents that are connected
by equal buckets make up one tree, so each is compared in one place only. Buckets
with many shingles are taken first, as unrelated documents seldom agree on them;
shingles that look common in a sample don't count there, so that passages which
many documents share seldom bring documents together. The order decides how much
is compared, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderyard.llm.components import connected_components
from orderyard.llm.shingles import mix, shingle_set
from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

SHINGLE_WORDS = 3
PERCENT = 90
#: Bits of the smallest signature; larger sets have four or more bits per shingle.
MIN_BITS = 1024
#: Documents below one leaf, and children of an inner node.
LEAF, FANOUT = 16, 8
#: Larger trees are cut into blocks of about this many documents, and each pair of blocks is a task of its own.
BLOCK = 1_000
#: Rows of small trees that are compared in one call.
CALL_ROWS = 5_000
#: Documents in which common shingles are looked for, and how many of them make a shingle common.
SAMPLE, COMMON = 10_000, 4
#: Slots of the table of common shingles; others that fall into a marked slot count as common too.
SLOT_BITS = 22
#: Pairs of documents compared at once.
STEP = 1 << 16


def signature(shingles: np.ndarray) -> np.ndarray:
    size = max(MIN_BITS, 1 << (4 * len(shingles) - 1).bit_length()) if len(shingles) else MIN_BITS
    bits = np.zeros(size, np.uint8)
    bits[shingles & np.uint64(size - 1)] = 1
    return np.packbits(bits)


def _similar(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """overlap / union >= percent / 100, in whole numbers; sizes: of both sets together."""
    return overlap * (100 + percent) >= percent * sizes


class SignatureTree:
    """Levels of nodes over documents in order of size; level 0 holds the documents."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        bits, sizes = bitmaps[self.order], sizes[self.order]
        spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # shingles that share a bit with another
        self.levels, self.fanouts = [(bits, sizes, sizes, spare)], []
        while len(bits) > 1:
            n = LEAF if len(self.levels) == 1 else FANOUT
            at = np.arange(0, len(bits), n)
            _, low, high, spare = self.levels[-1]
            bits = np.bitwise_or.reduceat(bits, at, axis=0)
            self.levels.append((bits, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(spare, at)))
            self.fanouts.append(n)

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of documents that may be similar, by traversing the tree against itself."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            bits, low, high, spare = self.levels[level]
            fits = (high[a] * 100 >= low[b] * percent) & (high[b] * 100 >= low[a] * percent)
            a, b = a[fits], b[fits]
            most = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            may = _similar(np.minimum(most, np.minimum(high[a], high[b])), low[a] + low[b], percent)
            a, b = a[may], b[may]
            if level == 0:
                if len(a):
                    yield self.order[a], self.order[b]
                continue
            n, below = self.fanouts[level - 1], len(self.levels[level - 1][0])
            step = np.arange(n)
            for i in range(0, len(a), max(1, STEP // (n * n))):
                part = slice(i, i + max(1, STEP // (n * n)))
                left = np.repeat(a[part, None] * n + step, n, axis=1).ravel()
                right = np.tile(b[part, None] * n + step, (1, n)).ravel()
                keep = (left < below) & (right < below) & ((left < right) if level == 1 else (left <= right))
                stack.append((level - 1, left[keep], right[keep]))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def bucket_names(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Names of buckets of a set's shingles; any other set that is linked to it has one of them too.

    The number of buckets follows from a range of sizes, with the larger set's
    range holding for both, so a set near the end of its range has buckets for
    the next one as well. Both sets take their first buckets in one order, which
    depends on a bucket's shingles alone, and take more than can differ.
    """
    n = len(shingles)
    differ = n * (100 - percent) // percent
    if not differ:
        return np.empty(0, np.uint64)  # linked to equal sets only
    names = []
    for size in range((n - 1).bit_length(), (n * 100 // percent - 1).bit_length() + 1):
        buckets = ((1 << size) * (100 - percent) // percent + 1) * 6 // 5
        bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        sums = np.zeros(buckets, np.uint64)
        sums[bucket[starts]] = np.add.reduceat(shingles, starts)
        name = mix(mix(sums) + np.arange(buckets, dtype=np.uint64) + np.uint64(buckets << 32))
        rare = np.bincount(bucket, ~common[_slots(shingles)], buckets).astype(np.uint64)
        rank = (rare << np.uint64(40)) | (name >> np.uint64(24))
        names.append(name[rank >= np.partition(rank, buckets - 1 - differ)[buckets - 1 - differ]])
    return np.concatenate(names)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, the set and its signature."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py() or b"", words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary()),
                 pa.array([signature(x).tobytes() for x in found], pa.binary())], ["doc", "n", "shingles", "bits"])

    return docs.mapInArrow(sets, "doc long, n long, shingles binary, bits binary")


def _common_slots(docs: DataFrame, words: int) -> np.ndarray:
    """Marks the slots of shingles that several documents of a sample hold."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(1):
                found = np.unique(_slots(shingle_set(text.as_py() or b"", words)))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["slot"])

    share = max(1, docs.count() // SAMPLE)
    seen = docs.where(F.pmod(F.xxhash64("doc"), F.lit(share)) == 0).mapInArrow(slots, "slot long")
    counts = seen.groupBy("slot").agg(F.count("*").alias("n"))
    # Unrelated shingles share slots too, so a common one must stand out from the mean.
    counts = stored(counts, "shingle-slots")
    usual = counts.agg(F.avg("n")).first()[0] or 0.0
    common = np.zeros(1 << SLOT_BITS, bool)
    common[counts.where(F.col("n") >= COMMON + 2 * usual).select("slot").toPandas()["slot"]] = True
    return common


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, two sums that name the set, and names of its buckets."""
    marked = np.packbits(_common_slots(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(marked).astype(bool)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py() or b"", words)
                squares = np.sum(found * found, dtype=np.uint64)
                rows.append((len(found), int(np.sum(found, dtype=np.uint64).view(np.int64)), int(squares.view(np.int64)),
                             bucket_names(found, common, percent).view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             ["doc", "n", "name1", "name2", "buckets"])

    return docs.mapInArrow(describe, "doc long, n long, name1 long, name2 long, buckets array<long>")


def _by_task(rows: DataFrame, n_rows: int, compare, schema: str) -> DataFrame:
    """Apply compare to each tree's rows (or pair of blocks); small trees share a call."""
    task = ["tree", "low", "high"]

    def compare_all(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(task, ignore_index=True)
        new = (batch[task] != batch[task].shift()).any(axis=1).to_numpy()
        bounds = np.append(np.flatnonzero(new), len(batch))
        return pd.concat([compare(batch.iloc[a:b].reset_index(drop=True)) for a, b in zip(bounds, bounds[1:])])

    calls = F.pmod(F.xxhash64(*task), F.lit(n_rows // CALL_ROWS + 1))
    return rows.withColumn("call", calls).groupBy("call").applyInPandas(compare_all, schema)


def _folded(bitmaps: pd.Series, size: int) -> np.ndarray:
    """Signatures of several lengths in the shortest of them: bits that fall together are joined by OR."""
    return np.stack([np.bitwise_or.reduce(np.frombuffer(x, np.uint64).reshape(-1, size // 8), axis=0) for x in bitmaps])


def _pairs(rows: pd.DataFrame, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that may be similar; in a pair of blocks, only those with one document of each."""
    block, one_block = rows["block"].to_numpy(), rows["low"].iloc[0] == rows["high"].iloc[0]
    n, length = rows["n"].to_numpy(), rows["bits"].map(len).to_numpy()
    lengths = np.unique(length)
    for short in lengths:
        for long in lengths[lengths >= short]:
            # Of two lengths, only the largest small sets and the smallest large ones are near in size.
            near = (length == short) & (n * 100 >= n[length == long].min() * percent)
            near |= (length == long) & (n * percent <= n[length == short].max() * 100)
            at = np.flatnonzero(near)
            if len(at) < 2:
                continue
            for a, b in SignatureTree(_folded(rows["bits"].iloc[at], short), n[at]).pairs(percent):
                a, b = at[a], at[b]
                fits = (one_block | (block[a] != block[b])) & ((short == long) | (length[a] != length[b]))
                yield a[fits], b[fits]


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Documents with a possible partner in a tree: tree, low, high, block, doc. entries: tree, n_docs, doc, n, bits."""

    def possible(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(rows), bool)
        for a, b in _pairs(rows, percent):
            found[a] = found[b] = True
        return rows.loc[found, ["tree", "low", "high", "block", "doc"]]

    blocks = F.ceil(F.col("n_docs") / BLOCK).cast("int")
    dealt = entries.withColumn("block", F.pmod(F.xxhash64("doc"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "tree", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc", "n", "bits")
    return _by_task(dealt, entries.count(), possible, "tree long, low int, high int, block int, doc long")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each tree; members have shingles besides."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        group, doc, out = np.arange(len(rows)), rows["doc"].to_numpy(), []  # connected documents aren't compared again
        n = rows["n"].to_numpy()
        for a, b in _pairs(rows, percent):
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            cuts = np.flatnonzero(np.diff(a, prepend=-1))
            for i, others in zip(a[cuts], np.split(b, cuts[1:])):
                others = others[group[others] != group[i]]
                if not len(others):
                    continue
                # All partners of a document are looked up in its sorted set at once.
                shingles, lengths = np.concatenate([sets[j] for j in others]), n[others]
                at = np.minimum(np.searchsorted(sets[i], shingles), n[i] - 1)
                overlap = np.add.reduceat(sets[i][at] == shingles, np.cumsum(lengths) - lengths, dtype=np.int64)
                for j in others[_similar(overlap, lengths + n[i], percent)]:
                    if group[i] != group[j]:
                        out.append((doc[i], doc[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return stored(_by_task(members, members.count(), verify, "a long, b long"), "similar-links")


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of at least percent / 100.

    Columns: the key (a long that is never null and never repeats), n_shingles,
    component_id (the smallest key that links reach). Texts without words have
    no shingles and no links. Documents with equal sets are one to the trees.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    described = stored(_describe(docs, words, percent), "shingle-names")
    names = ["n", "name1", "name2"]
    same = stored(described.where("n > 0").groupBy(*names).agg(F.min("doc").alias("least_doc")), "equal-sets")
    entries = described.join(same.select(F.col("least_doc").alias("doc")), "doc", "left_semi").select(
        "doc", F.explode("buckets").alias("bucket"))
    least = entries.groupBy("bucket").agg(F.min("doc").alias("b"))
    trees = stored(connected_components(entries.join(least, "bucket").select(F.col("doc").alias("a"), "b")).select(
        F.col("node").alias("doc"), F.col("component").alias("tree")), "signature-trees")
    sets = stored(_sets(docs.join(trees.select("doc"), "doc", "left_semi"), words), "shingle-sets")
    members = trees.join(trees.groupBy("tree").agg(F.count("*").alias("n_docs")), "tree")
    found = stored(_candidates(members.join(sets.select("doc", "n", "bits"), "doc"), percent), "similar-candidates")
    links = _links(found.join(sets, "doc"), percent)

    components = stored(connected_components(links), "similar-components")
    labelled = stored(same.join(components.withColumnRenamed("node", "least_doc"), "least_doc", "left").select(
        *names, F.coalesce("component", "least_doc").alias("component_id")), "set-components")
    return described.select("doc", *names).join(labelled, names, "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under a similarity of 0.9 on three-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))
