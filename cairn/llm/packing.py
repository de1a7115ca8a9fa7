"""Best-fit packing of tokenized documents into fixed-length sequences.

Works in bulk steps from the longest pieces to the shortest: pieces and the
gaps of open sequences are kept sorted by size, all pieces of one size are
matched to the smallest gaps that hold them, ranks decide which piece takes
which gap, the gaps shrink, and the step repeats until every piece is placed.
Pieces of one size are interchangeable, and so are gaps of one size, so a step
moves whole ranges of ranks. Its input is the number of pieces of each length
(at most one entry per token of a sequence), however many documents there are;
the documents themselves are ranked and placed where they lie.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cairn.llm.common import ready, stored
from cairn.llm.tokens import encoded

PER_GROUP = 50_000  # pieces ranked together in one task, about


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode each text, append ``end_id`` and cut what is longer than ``size``.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers). The first piece takes the
    remainder, all later ones are full.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, offsets in encoded(batches, vocabulary):
            row, piece, start, length, crc = [], [], [], [], []
            for i in range(len(keys)):
                own = np.append(ids[offsets[i]:offsets[i + 1]], end_id).astype("<u4")
                cuts = [0, *range(len(own) % size or size, len(own) + 1, size)] if len(own) > size else [0, len(own)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(own[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = ready(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length into sequences of ``size``.

    Returns rows (length, rank, sequence, offset, n): the n pieces of that
    length ranked from ``rank`` go to as many sequences numbered from
    ``sequence``, each at ``offset``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by size: ranges of sequences
    moves, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, size + 1) if gaps[g]), None)
            if gap is None:
                new = -(-left // (size // length))
                gaps[size].append((opened, opened + new))
                opened += new
                continue
            first, last = gaps[gap].pop()
            n = min(left, last - first)
            if first + n < last:
                gaps[gap].append((first + n, last))
            if gap > length:
                gaps[gap - length].append((first, first + n))
            moves.append((length, rank, first, size - gap, n))
            rank, left = rank + n, left - n
    return pd.DataFrame(moves, columns=["length", "rank", "sequence", "offset", "n"])


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, ...).

    Sequences hold at most ``size`` tokens, without holes. Equal lengths are
    ranked in groups of bounded size dealt out by hash, so one very common
    length does not end in one task. An empty table gives an empty result.
    """
    total = pieces.count()
    groups = total // PER_GROUP + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(W.partitionBy("length").orderBy("_group")) - F.col("_n")
    bases = sizes.select("length", "_group", before.alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = best_fit(counts, size)
    width = max(counts.values(), default=0) + 1
    starts = (plan["length"] * width + plan["rank"]).to_numpy()
    order = np.argsort(starts)
    starts, first, offset = starts[order], plan["sequence"].to_numpy()[order], plan["offset"].to_numpy()[order]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            key = (b["length"] * width + b["_rank"]).to_numpy()
            move = np.searchsorted(starts, key, side="right") - 1
            yield b.drop(columns="_rank").assign(sequence_id=first[move] + key - starts[move], offset=offset[move])

    own = W.partitionBy("length", "_group").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = dealt.withColumn("_in", F.row_number().over(own) - 1).join(bases, ["length", "_group"]).select(
        *pieces.columns, (F.col("_before") + F.col("_in")).alias("_rank"))
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ready(ranked).mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, size: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and pack them into as few sequences of ``size`` tokens as best fit finds.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    one row per piece. Null and empty texts are one end token. Rows that
    repeat an id are packed like others; rows without an id keep a null one.
    """
    return pack(stored(token_pieces(docs, vocabulary, end_id, size, id_col, text_col)), size)
