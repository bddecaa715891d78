"""Binary token files with fixed-width packed ids.

A corpus is written as files of blocks in ascending ``doc_id`` order. A block holds whole
documents:

====================  =====================================================
bytes                 content
====================  =====================================================
4                     ``TKB1``
4                     bits per id
4                     documents in the block, ``d``
4                     ids in the block, ``n``
8                     shard number; shards follow one another in id order
8                     ids in the shard before this block
``8 d``               document ids (the smallest integer stands for null)
``4 d``               ids of each document
``ceil(n / 8) bits``  ids, packed: every 8 ids take ``bits`` whole bytes
1                     line feed
====================  =====================================================

All integers are little-endian. Every length follows from the header, so a reader hops
from block to block (:func:`block_offsets`) and unpacks only the ids it needs, with numpy.
Spark's own writer stores the blocks: a lost task leaves no partial file, and any file
system that Spark reaches will do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.text_hashing import slices
from orchard.llm.token_ids import append_end, binary_runs, word_encoder

MAGIC = b"TKB1"
HEADER = "<4sIIIQQ"
BLOCK_IDS = 1 << 18
#: Blocks per file: at 32 bits an id, a file stays under 70 MB.
FILE_BLOCKS = 64
NULL_ID = -(2**63)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` in ``bits`` bits each, lowest bit first."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, at + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(data: bytes | memoryview, bits: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of packed ids, reading only their bytes."""
    begin, end = first // 8, -(-(first + count) // 8)
    groups = np.frombuffer(data, np.uint8, (end - begin) * bits, begin * bits).reshape(-1, bits)
    out = np.zeros((len(groups), 8), np.uint64)
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        for k in range(-(-(shift + bits) // 8)):
            out[:, lane] |= groups[:, at + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] >>= np.uint64(shift)
    mask = np.uint64((1 << bits) - 1)
    return (out.reshape(-1)[first - 8 * begin :][:count] & mask).astype(np.uint32)


def block_offsets(data: bytes | memoryview) -> list[int]:
    """Where each block of a file begins, from the headers alone."""
    at, found = 0, []
    while at < len(data):
        found.append(at)
        magic, bits, docs, ids, _, _ = struct.unpack_from(HEADER, data, at)
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        at += struct.calcsize(HEADER) + 12 * docs + -(-ids // 8) * bits + 1
    return found


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, bits: int | None = None) -> None:
    """Encode ``documents`` (doc_id, text) and write them as token files in a new ``folder``.

    A null or empty text is one ``end_id``. Repeated ids keep all their rows, in no set
    order among themselves; a null id sorts first; other columns are ignored. ``bits`` is by default the
    smallest width that holds the tokenizer's vocabulary and ``end_id``.
    """
    if bits is None:
        bits = int(max(word_encoder(tokenizer_path).tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id, 1)).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                ids, counts = append_end(*word_encoder(tokenizer_path).encode(part.column("text")), end_id)
                keys = pc.fill_null(part.column("doc_id").cast(pa.int64()), NULL_ID).to_numpy(zero_copy_only=False)
                ends = np.cumsum(counts)
                cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_IDS)) + 1).tolist(), len(keys)]
                out = []
                for a, b in zip(cuts, cuts[1:], strict=False):
                    at, to = int(ends[a] - counts[a]), int(ends[b - 1])
                    head = struct.pack(HEADER, MAGIC, bits, b - a, to - at, shard, before + at)
                    table = keys[a:b].astype("<i8").tobytes() + counts[a:b].astype("<u4").tobytes()
                    out.append(head + table + pack_bits(ids[at:to], bits))
                before += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["block"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(blocks, "block binary")
        .select(F.col("block").cast("string"))
        .write.option("maxRecordsPerFile", FILE_BLOCKS)
        .text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files: doc_id, shard, place (its first id's place in the shard), n_ids, ids.

    ``ids`` is binary, little-endian unsigned 32-bit.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = memoryview(content.as_buffer())
                for at in block_offsets(data):
                    _, bits, docs, ids, shard, before = struct.unpack_from(HEADER, data, at)
                    at += struct.calcsize(HEADER)
                    keys = np.frombuffer(data, "<i8", docs, at)
                    counts = np.frombuffer(data, "<u4", docs, at + 8 * docs).astype(np.int64)
                    flat = unpack_bits(data[at + 12 * docs :], bits, 0, ids)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys, mask=keys == NULL_ID),
                            pa.array(np.full(docs, shard, np.int64)),
                            pa.array(before + np.cumsum(counts) - counts),
                            pa.array(counts),
                            binary_runs(flat, counts),
                        ],
                        ["doc_id", "shard", "place", "n_ids", "ids"],
                    )

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(documents, "doc_id long, shard long, place long, n_ids long, ids binary")


def shard_starts(documents: DataFrame) -> DataFrame:
    """Ids before each shard (one row a shard), from a table with ``shard`` and ``n_ids``."""
    totals = documents.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))
