"""Packing of whole documents into few sequences by patterns of lengths.

All that matters for packing is how many pieces there are of each length. Patterns
of two or three lengths that fill a sequence exactly are repeated so that together
they use up this histogram, as non-negative least squares finds it. The repeats are
rounded down, and what is left over is packed longest first, each into the fullest
sequence that has room. The plan has a few thousand entries, however many documents
there are; each piece then finds its sequence from its number among equal lengths.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from orderyard.llm.packing import load_tokenizer
from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

MAX_LENGTH = 1024
END_ID = 2
#: Bytes of token ids that a worker gathers before it hands them on.
OUTPUT_BYTES = 16 << 20
#: Rounds of least squares, patterns that each round may add, and how much of a gap a new one must close.
ROUNDS, NEW_PATTERNS, LEAST_GAIN = 25, 64, 0.1

#: A pattern lists (length, pieces of it) and is repeated so many times.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def full_patterns(pieces: np.ndarray) -> np.ndarray:
    """All sets of two or three lengths in use that fill a sequence; a row per set, with 0 for no third piece."""
    longest = len(pieces) - 1
    a, b = np.meshgrid(np.arange(longest), np.arange(longest), indexing="ij")
    c = longest - a - b
    fits = (a <= b) & (b <= c) & (b > 0)
    sets = np.stack([a[fits], b[fits], c[fits]], axis=1)
    return sets[((pieces[sets] > 0) | (sets == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns in use and their repeats, not below 0, whose pieces come closest to the histogram by least squares.

    Gaps weigh more the longer the pieces are, as short ones fit in anywhere later.
    An active-set method: patterns that would still close a gap join those in use,
    at most one per length in a round, and all that fall below 0 leave.
    """
    weight = (np.arange(len(pieces)) / len(pieces)) ** 4
    target = pieces * weight
    used, repeats, closest = np.empty(0, np.int64), np.empty(0), (np.inf, np.empty(0, np.int64), np.empty(0))

    for _ in range(ROUNDS):
        a = np.zeros((len(pieces), len(used)))
        np.add.at(a, (patterns[used].T, np.arange(len(used))), 1)
        a *= weight[:, None]
        while len(used):
            repeats = np.linalg.solve(a.T @ a + 1e-9 * np.eye(len(used)), a.T @ target)
            stays = repeats > 0
            if stays.all():
                break
            used, a = used[stays], a[:, stays]
        repeats = repeats[:len(used)]
        gap = target - a @ repeats
        closest = min(closest, (float(gap @ gap), used, repeats), key=lambda x: x[0])
        gain = (gap * weight)[patterns].sum(axis=1)
        gain[used] = 0
        new, taken = [], set()
        for p in np.argsort(-gain)[:NEW_PATTERNS * 32]:
            if gain[p] < LEAST_GAIN or len(new) == NEW_PATTERNS:
                break
            lengths = set(patterns[p].tolist()) - {0}
            if not lengths & taken:
                new.append(p)
                taken |= lengths
        if not new:
            break
        used = np.append(used, new).astype(np.int64)
    return closest[1:]


def pack_rest(pieces: np.ndarray) -> list[Pattern]:
    """Longest pieces first, each into a sequence with the least room that suffices; equal sequences are filled together."""
    longest = len(pieces) - 1
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(longest, 0, -1):
        left = int(pieces[length])
        for room in range(length, longest):
            waiting = by_room[room] if left else []
            by_room[room] = [] if left else by_room[room]
            while waiting:
                content, count = waiting.pop()
                fit = room // length
                if left >= fit:
                    filled = min(count, left // fit)
                    by_room[room - fit * length].append((content + ((length, fit),), filled))
                    left -= filled * fit
                    count -= filled
                if count and 0 < left < fit:
                    by_room[room - left * length].append((content + ((length, left),), 1))
                    left, count = 0, count - 1
                if count:
                    by_room[room].append((content, count))
                if not left:
                    by_room[room] += waiting
                    break
            if not left:
                break
        if left:
            each = longest // length
            if left // each:
                by_room[longest - each * length].append((((length, each),), left // each))
            if left % each:
                by_room[longest - left % each * length].append((((length, left % each),), 1))
    return [pattern for patterns in by_room.values() for pattern in patterns]


def plan_sequences(pieces: np.ndarray) -> list[Pattern]:
    """Patterns that hold every piece of the histogram; its last place counts pieces that fill a sequence alone."""
    left = pieces.astype(np.int64).copy()
    plan: list[Pattern] = [(((len(left) - 1, 1),), int(left[-1]))] if left[-1] else []
    left[-1] = left[0] = 0
    patterns = full_patterns(left)
    used, repeats = fit_repeats(patterns, left)
    for p, count in sorted(zip(used.tolist(), np.floor(repeats + 1e-6).astype(int).tolist()), key=lambda x: -x[1]):
        lengths, each = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        count = min(count, int((left[lengths] // each).min()))
        if count > 0:
            left[lengths] -= count * each
            plan.append((tuple(zip(lengths.tolist(), each.tolist())), count))
    return plan + pack_rest(left)


def _slots(plan: list[Pattern]) -> dict[int, list[tuple[int, int, int, int]]]:
    """By length: (number of the first piece, pieces in one sequence, first sequence, offset there), ascending."""
    slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    placed: dict[int, int] = defaultdict(int)
    sequence = 0
    for content, count in plan:
        offset = 0
        for length, each in content:
            slots[length].append((placed[length], each, sequence, offset))
            placed[length] += each * count
            offset += each * length
        sequence += count
    return slots


def _tokenized(docs: DataFrame, ranks_path: str, longest: int, key: str, text: str) -> DataFrame:
    """Pieces of token ids, each numbered among the pieces of its length in the same partition."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = load_tokenizer(ranks_path), END_ID.to_bytes(4, "little")
        partition, seen = TaskContext.get().partitionId(), [0] * (longest + 1)
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            size = 0

            def cut_pieces() -> pa.RecordBatch:
                rows, *rest = columns
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([partition] * len(rows), pa.int32()),
                     *(pa.array(c, kind) for c, kind in zip(rest, kinds))],
                    ["key", "partition", "piece", "start", "length", "nth", "ids"])

            for row in range(batch.num_rows):
                ids = tokenizer.encode_to_numpy(batch.column(1)[row].as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                start, stop = 0, total % longest or longest
                piece = 0
                while start < total:
                    for column, value in zip(columns, (row, piece, start, stop - start, seen[stop - start], ids[4 * start:4 * stop])):
                        column.append(value)
                    seen[stop - start] += 1
                    start, stop, piece = stop, stop + longest, piece + 1
                size += len(ids)
                if size >= OUTPUT_BYTES:
                    yield cut_pieces()
                    columns, size = [[] for _ in range(6)], 0
            if columns[0]:
                yield cut_pieces()

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("partition", T.IntegerType()),
                           T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("nth", T.LongType()), T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(cut, schema)


def pack_by_patterns(docs: DataFrame, ranks_path: str, longest: int = MAX_LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: the key, piece, start, length, sequence_id, offset, ids.

    ids holds little-endian unsigned 32-bit token ids; each document ends with the
    end id, so null and empty texts give one piece of length 1. Documents of up to
    `longest` ids stay whole; of longer ones all pieces but the first are that long.
    Pieces lie in their sequence at `offset` without gaps. Keys may be null or
    repeat; every row is packed for itself. An empty table gives no rows. The plan is
    made on the driver, from one count per length, in time that grows with the cube
    of `longest`.
    """
    pieces = stored(_tokenized(docs, ranks_path, longest, key, text), "token-pieces")
    counts = stored(pieces.groupBy("partition", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = np.zeros(longest + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("pieces")).collect():  # a row per length
        histogram[length] = n
    slots = docs.sparkSession.createDataFrame(
        list(_slots(plan_sequences(histogram)).items()),
        "length long, slots array<struct<first: long, each: long, sequence: long, offset: long>>")
    earlier = Window.partitionBy("length").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows its size and moves the token ids only if it is large.
    before = stored(counts.select("partition", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")), "earlier-pieces")
    place = F.element_at(F.filter("slots", lambda s: s["first"] <= F.col("number")), -1)
    return (
        pieces.join(before, ["partition", "length"]).join(F.broadcast(slots), "length")  # a row per length
        .withColumn("number", F.col("before") + F.col("nth")).withColumn("slot", place)
        .withColumn("inside", F.col("number") - F.col("slot.first"))
        .select(F.col("key").alias(key), "piece", "start", "length",
                (F.col("slot.sequence") + F.expr("inside div slot.each")).alias("sequence_id"),
                (F.col("slot.offset") + F.expr("inside % slot.each") * F.col("length")).alias("offset"), "ids"))


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies among the training sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_by_patterns(read_table(spark, folder, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
