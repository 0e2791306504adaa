"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree halves the vectors again and again along random directions; vectors
close to a cut go to both sides, so near neighbours rarely part. Cuts keep off
places where many vectors lie, and a node that no cut would lighten stays whole.
Vectors are compared within leaves only, by their exact cosine, and what any leaf
of any tree links is united. Large leaves are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderyard.llm.components import connected_components
from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

MIN_COSINE = 0.95
TREES = 4
#: Vectors that a leaf holds on average, before overlap; nodes with fewer aren't cut.
LEAF_VECTORS = 500
#: Larger leaves are dealt into blocks of about this many vectors, and each pair of blocks is a task of its own.
BLOCK = 16_000
#: Half the width of the strip around a cut that belongs to both sides, for unit vectors times sqrt(dimensions).
SPILL = 0.25
#: Vectors that the cuts are fitted on, at most; all vectors are then dealt to the leaves.
SAMPLE = 20_000
#: Rows that are compared with a whole block at once.
STEP = 512


def unit_rows(vectors: list[np.ndarray]) -> np.ndarray:
    rows = np.asarray(np.stack(vectors), np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square is lost or overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _padded(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Unit vectors of one width; shorter and longer vectors only need some leaf of their own kind."""
    full = np.zeros((len(vectors), width))
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        full[at, :min(size, width)] = unit_rows([vectors[i] for i in at])[:, :width]
    return full


def _best_cut(places: np.ndarray) -> float:
    """Where a node with these sorted places is cut; infinity leaves it whole.

    The best cut leaves the fewest pairs within the two sides. Vectors that go
    to both sides must be worth it: the pairs saved outweigh half their share.
    """
    n = len(places)
    some = places[::max(1, n // 64)]
    cuts = np.concatenate([[np.median(places)], some, some - 1.01 * SPILL, some + 1.01 * SPILL])
    left = np.searchsorted(places, cuts + SPILL) / n
    right = 1 - np.searchsorted(places, cuts - SPILL) / n
    pairs = left ** 2 + right ** 2
    best = pairs.argmin()
    return cuts[best] if pairs[best] < 1 - (left[best] + right[best] - 1) / 2 else np.inf


@dataclass
class ProjectionTree:
    """One random direction per level, and one cut per node; what isn't cut goes left."""

    directions: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, seed: int, least: float = 2) -> ProjectionTree:
        """least: vectors of the sample that a node must hold to be cut."""
        directions = np.random.default_rng(seed).standard_normal((sample.shape[1], depth))
        directions *= np.sqrt(sample.shape[1]) / np.linalg.norm(directions, axis=0)
        tree = cls(directions, [])
        for level in range(depth):
            row, node = tree.leaves(sample)
            place = (sample @ directions[:, level])[row]
            order = np.lexsort((place, node))
            node, place = node[order], place[order]
            starts = np.flatnonzero(np.diff(node, prepend=-1))
            cut = np.full(1 << level, np.inf)
            for i, own in zip(node[starts], np.split(place, starts[1:])):
                if len(own) >= max(least, 2):
                    cut[i] = _best_cut(own)
            tree.cuts.append(cut)
        return tree

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a row belongs to."""
        row, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        places = rows @ self.directions
        for level, cut in enumerate(self.cuts):
            off = places[row, level] - cut[node]
            left, right = off < SPILL, off >= -SPILL
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null, no null or non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _first_shared(leaves: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least leaf that both rows belong to. leaves: one row each, filled up with -1."""
    least = np.full(len(a), np.iinfo(np.int64).max)
    for column in leaves.T:
        own = column[a]
        shared = (own >= 0) & (leaves[b] == own[:, None]).any(axis=1)
        least = np.where(shared, np.minimum(least, own), least)
    return least


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Per vector of two blocks of a leaf: copies linked to it here and nowhere before, and a vector that its links reach.

    Vectors with the same leaves are counted together, so many links cost little.
    """
    leaf, low, high, blocks = rows["task"].iloc[0]
    kind, kinds = pd.factorize(rows["leaves"].map(tuple))
    order = np.argsort(kind, kind="stable")
    rows, kind = rows.iloc[order], kind[order]
    leaves = np.full((len(kinds), max(map(len, kinds))), -1, np.int64)
    for i, own in enumerate(kinds):
        leaves[i, :len(own)] = own
    copies, point, block = rows["copies"].to_numpy(), rows["point"].to_numpy(), rows["share"].to_numpy() % blocks
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def count(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> None:
        starts = np.flatnonzero(np.diff(kind[b], prepend=-1))
        linked = np.add.reduceat(near * copies[b], starts, axis=1)
        x, y = np.nonzero(linked)
        for j in range(0, len(x), 1 << 16):  # a pair counts in the least leaf that both are in
            i, k = x[j:j + (1 << 16)], y[j:j + (1 << 16)]
            here = _first_shared(leaves, kind[a[i]], kind[b[starts[k]]]) == leaf
            np.add.at(links, a[i[here]], linked[i[here], k[here]])

    def unite(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):  # least reachable row, by passing roots along the links
            least = np.minimum(root[a], root[b])
            if (root[a] == least).all() and (root[b] == least).all():
                break
            for side in (a, b):
                np.minimum.at(root, root[side], least)
                np.minimum.at(root, side, least)
            while (root != root[root]).any():
                root[:] = root[root]

    sizes = rows["vector"].map(len).to_numpy()
    for size in np.unique(sizes):  # only vectors of one length can be compared
        first, second = (np.flatnonzero((sizes == size) & (block == side)) for side in (low, high))
        if not len(first) or not len(second):
            continue
        unit = unit_rows(rows["vector"].iloc[second].tolist())
        for i in range(0, len(first), STEP):
            a = first[i:i + STEP]
            near = unit_rows(rows["vector"].iloc[a].tolist()) @ unit.T >= min_cosine
            if low == high:
                near[np.arange(len(a)), np.arange(i, i + len(a))] = False
            if near.any():
                count(a, second, near)
                if low != high:
                    count(second, a, near.T)
                x, y = np.nonzero(near & (root[a][:, None] != root[second]))
                unite(a[x], second[y])
    found = (links > 0) | (root != np.arange(len(rows)))
    return pd.DataFrame({"point": point, "links": links, "reaches": point[root]})[found]


def _tasks(points: DataFrame, trees: int) -> DataFrame:
    """Vectors with all their leaves, once for each pair of blocks (`task`) that they are compared in."""
    n = points.count()
    sample = points.orderBy(F.xxhash64("point")).limit(SAMPLE).select("vector").toPandas()["vector"].tolist()
    width = max(map(len, sample), default=1)
    fitted = _padded(sample, width)
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF_VECTORS))))
    part = len(sample) / max(n, 1)
    forest = [ProjectionTree.fit(fitted, depth, seed, LEAF_VECTORS * part) for seed in range(trees)]
    blocks = [np.ceil(np.bincount(tree.leaves(fitted)[1], minlength=1 << depth) / max(part, 1e-300) / BLOCK)
              .astype(np.int64).clip(1) for tree in forest]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own: list[list[int]] = [[] for _ in range(len(batch))]
            tasks: list[list[list[int]]] = [[] for _ in range(len(batch))]
            full, share = _padded(batch["vector"].tolist(), width), batch["share"].tolist()
            for t, tree in enumerate(forest):
                for row, leaf in zip(*(x.tolist() for x in tree.leaves(full))):
                    name, k = (t << depth) + leaf, int(blocks[t][leaf])
                    own[row].append(name)
                    block = share[row] % k
                    tasks[row] += [[name, min(block, other), max(block, other), k] for other in range(k)]
            yield batch.assign(leaves=own, tasks=tasks)

    shared = points.withColumn("share", F.shiftrightunsigned(F.xxhash64("point", F.lit(1)), 1))
    return shared.mapInPandas(
        deal, "vector array<double>, point long, copies long, share long, leaves array<long>, tasks array<array<long>>"
    ).withColumn("task", F.explode("tasks")).drop("tasks")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Links and components of vectors with a cosine of at least min_cosine.

    Columns: the key (a long that is never null), n_links (other rows linked
    directly), component_id (smallest key that links reach), kept. Equal vectors
    are compared once and counted as often as they occur. Vectors without a
    direction, and vectors of different lengths, don't link.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    points = stored(rows.where(usable(F.col("vector"))).groupBy("vector").agg(
        F.min("key").alias("point"), F.count("*").alias("copies")), "distinct-vectors")
    found = stored(_tasks(points, trees).groupBy("task").applyInPandas(
        lambda rows: _compare(rows, min_cosine), "point long, links long, reaches long"), "vector-links")
    components = connected_components(found.select(F.col("point").alias("a"), F.col("reaches").alias("b")))
    labelled = stored(
        points.join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left")
        .join(components.withColumnRenamed("node", "point"), "point", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "point").alias("component_id")), "linked-vectors")
    return rows.join(labelled, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id")).withColumn("kept", F.col(key) == F.col("component_id"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
