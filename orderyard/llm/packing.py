"""Training sequences by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two.
Every piece is a sequence of its own, so none crosses documents and none needs
padding; batches are formed from sequences of one length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orderyard.sources.inputs import read_table

MAX_LENGTH = 1024
END_ID = 0
#: Bytes of token ids that a worker gathers before it hands them on.
OUTPUT_BYTES = 16 << 20
#: How the byte-level vocabulary splits texts before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


def load_tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """A byte-level BPE from its file of ranks; the end-of-text string gets the first free id."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def binary_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Lengths that add up to tokens: the longest as often as it fits, then each power of two once at most."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, ranks_path: str, longest: int = MAX_LENGTH, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per sequence: the key, start, length, doc_tokens, sequence_id, ids.

    ids holds little-endian unsigned 32-bit token ids; each document ends with
    the end id, so null and empty texts give one sequence of length 1. start
    counts the document's ids before the piece. Sequence ids ascend with the
    length, so equal lengths lie together when ordered by id. Keys may be null
    or repeat; every row is packed for itself.
    """
    kind = docs.schema[key].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks_path)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, starts, lengths, totals, ids, size = [], [], [], [], [], 0

            def packed() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    ["key", "start", "length", "doc_tokens", "ids"])

            for row in range(batch.num_rows):
                found = tokenizer.encode_to_numpy(batch.column(1)[row].as_py() or "", allowed_special="all")
                all_ids = found.astype("<u4").tobytes() + end
                total, start = len(all_ids) // 4, 0
                for length in binary_lengths(total, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    ids.append(all_ids[4 * start:4 * (start + length)])
                    start += length
                size += len(all_ids)
                if size >= OUTPUT_BYTES:
                    yield packed()
                    rows, starts, lengths, totals, ids, size = [], [], [], [], [], 0
            if rows:
                yield packed()

    schema = T.StructType([T.StructField("key", kind), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    pieces = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(pack, schema)
    # The exponent of the length stands above the row's place (partition and row number).
    bucket = F.log2("length").cast("long")
    return pieces.withColumn("sequence_id", F.shiftleft(bucket, 58) + F.monotonically_increasing_id()).select(
        F.col("key").alias(key), "start", "length", "doc_tokens", "sequence_id", "ids")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies among the training sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
