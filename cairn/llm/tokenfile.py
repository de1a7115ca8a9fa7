"""Token ids stored in patched frame-of-reference blocks.

A document's ids are cut into blocks of 128. Each block stores its smallest id
and the differences from it, packed at the width that holds nine tenths of
them; the high bits of the few larger ones follow as an exception list. An
index of block starts lets a reader decode any part alone.

A block is: smallest id (4 bytes), width, number of ids, number of exceptions
(1 byte each), packed differences, exception places (1 byte each), exception
high bits (4 bytes each). Numbers are little-endian, bits run from high to low.

The files are Parquet, in folders ``part=N`` whose numbers follow the document
ids, with rows in ascending id order, so every store that Spark can write to
will do and a training job reads whole ranges of documents in sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cairn.llm.common import ready
from cairn.llm.tokens import encoded

BLOCK, HEAD = 128, 7
AT_ONCE = 4096       # blocks packed together
PER_PART = 20_000    # documents of one part, about


def _bits(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def encode_blocks(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode rows ``ids[offsets[i]:offsets[i + 1]]``.

    Returns the bytes of all blocks, the start of each block in them, and the
    number of each row's first block (with the total at the end).
    """
    sizes = np.diff(offsets)
    per_row = -(-sizes // BLOCK)
    first = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(sizes)), per_row)
    begin = offsets[row] + (np.arange(first[-1]) - first[row]) * BLOCK
    count = np.minimum(offsets[row + 1] - begin, BLOCK)
    parts, lengths = [], []
    for k in range(0, len(begin), AT_ONCE):
        b, n = begin[k:k + AT_ONCE], count[k:k + AT_ONCE]
        inside = np.arange(BLOCK) < n[:, None]
        grid = ids[np.minimum(b[:, None] + np.arange(BLOCK), len(ids) - 1)].astype(np.int64)
        low = np.where(inside, grid, np.iinfo(np.int64).max).min(axis=1)
        over = np.where(inside, grid - low[:, None], 0)
        ranked = np.sort(np.where(inside, over, np.iinfo(np.int64).max), axis=1)
        width = _bits(ranked[np.arange(len(b)), (n * 9 - 1) // 10])
        high = over >> width[:, None]
        patched = high > 0
        packed_size, extra = -(-n * width // 8), patched.sum(axis=1)
        size = HEAD + packed_size + 5 * extra
        at = np.cumsum(size) - size
        out = np.zeros(int(size.sum()), np.uint8)
        out[at[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
        out[at[:, None] + np.arange(4, 7)] = np.stack([width, n, extra], axis=1)
        for w in np.unique(width[width > 0]):
            rows = np.flatnonzero(width == w)
            bits = np.unpackbits(over[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2)
            packed = np.packbits(bits[:, :, 32 - w:].reshape(len(rows), -1), axis=1)
            used = np.arange(packed.shape[1]) < packed_size[rows, None]
            out[(at[rows, None] + HEAD + np.arange(packed.shape[1]))[used]] = packed[used]
        who, where = np.nonzero(patched)
        nth = np.arange(len(who)) - (np.cumsum(extra) - extra)[who]
        places = at[who] + HEAD + packed_size[who]
        out[places + nth] = where
        out[(places + extra[who] + 4 * nth)[:, None] + np.arange(4)] = (
            high[who, where].astype("<u4").view(np.uint8).reshape(-1, 4))
        parts.append(out)
        lengths.append(size)
    ends = np.cumsum(np.concatenate([*lengths, np.zeros(0, np.int64)]))
    return np.concatenate([*parts, np.zeros(0, np.uint8)]), np.concatenate([[0], ends]).astype(np.int64), first


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that begin at ``starts`` in ``data``, in that order."""
    parts = []
    for k in range(0, len(starts), AT_ONCE):
        at = starts[k:k + AT_ONCE]
        low = np.ascontiguousarray(data[at[:, None] + np.arange(4)]).view("<u4")[:, 0].astype(np.int64)
        width, n, extra = (data[at + j].astype(np.int64) for j in (4, 5, 6))
        packed_size = -(-n * width // 8)
        over = np.zeros((len(at), BLOCK), np.int64)
        for w in np.unique(width[width > 0]):
            rows = np.flatnonzero(width == w)
            spots = at[rows, None] + HEAD + np.arange(BLOCK * w // 8)
            bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
            bits[:, :, 32 - w:] = np.unpackbits(data[np.minimum(spots, len(data) - 1)], axis=1).reshape(-1, BLOCK, w)
            over[rows] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
        who = np.repeat(np.arange(len(at)), extra)
        nth = np.arange(len(who)) - (np.cumsum(extra) - extra)[who]
        places = at[who] + HEAD + packed_size[who]
        spots = (places + extra[who] + 4 * nth)[:, None] + np.arange(4)
        high = np.ascontiguousarray(data[spots]).view("<u4").reshape(-1).astype(np.int64)
        over[who, data[places + nth]] += high << width[who]
        parts.append((low[:, None] + over)[np.arange(BLOCK) < n[:, None]])
    return np.concatenate([*parts, np.zeros(0, np.int64)]).astype("<u4")


def write_token_file(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each and write them to ``path`` in id order.

    Null texts count as empty. Rows without an id come first; rows that
    repeat an id stand next to each other. Texts are encoded once, where they
    are read, and only packed ids are shuffled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    ids = rows.select("doc_id")
    parts = ids.count() // PER_PART + 1
    borders = ids.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    borders = np.unique(np.array((borders or []) if parts > 1 else [], np.int64))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, flat, offsets in encoded(batches, vocabulary):
            ends = offsets[1:]
            flat = np.insert(flat, ends, end_id)
            offsets = offsets + np.arange(len(offsets))
            data, starts, first = encode_blocks(flat, offsets)
            size, raw = starts[first], data.tobytes()
            own = starts[:-1] - np.repeat(size[:-1], np.diff(first))
            keys = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(borders, keys, side="left").astype(np.int32)), ids,
                 pa.array(np.diff(offsets)), pa.ListArray.from_arrays(first.astype(np.int32), own.astype(np.int32)),
                 pa.array([raw[a:b] for a, b in zip(size, size[1:])], pa.binary())],
                ["part", "doc_id", "n_tokens", "block_starts", "blocks"])

    packed = ready(rows).mapInArrow(
        blocks, "part int, doc_id long, n_tokens long, block_starts array<int>, blocks binary")
    # Each part has a task of its own; no pass over the texts is needed to choose it.
    (packed.repartitionById(len(borders) + 1, F.col("part")).sortWithinPartitions("part", "doc_id")
     .write.partitionBy("part").parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: doc_id, start, n_tokens, ids_crc32, one row per document.

    ``start`` counts the ids of all documents before it in the file;
    ``ids_crc32`` is taken over the decoded ids as little-endian unsigned
    32-bit integers.
    """
    schema = "part int, doc_id long, n_tokens long, block_starts array<int>, blocks binary"

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, index = batch.column(3).cast(pa.large_binary()), batch.column(2)
            begin = np.frombuffer(blocks.buffers()[1], np.int64)[blocks.offset:blocks.offset + len(blocks)]
            data = np.frombuffer(blocks.buffers()[2] or b"", np.uint8)
            per_row = index.value_lengths().to_numpy()
            starts = np.repeat(begin, per_row) + index.flatten().to_numpy()
            ids = decode_blocks(data, starts)
            ends = np.cumsum(data[starts + 5], dtype=np.int64)[np.cumsum(per_row) - 1]
            sizes = np.diff(ends, prepend=0)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                ["part", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.schema(schema).parquet(path)
    rows = ready(files).select("part", "doc_id", "block_starts", "blocks").mapInArrow(
        decoded, "part int, doc_id long, n_tokens long, ids_crc32 long")
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    bases = totals.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("base"))
    own = W.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(W.unboundedPreceding, 0)
    return rows.join(bases, "part").select(
        "doc_id", (F.col("base") + F.sum("n_tokens").over(own) - F.col("n_tokens")).alias("start"),
        "n_tokens", "ids_crc32")
