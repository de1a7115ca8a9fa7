"""SimHash near-duplicates, linked through fuzzy keys of the binary Golay code.

A fingerprint holds one bit per position of a 64-bit hash: 1 if the bit is
set in over half the document's word shingles. Two fingerprints that differ
in at most three bits are found without comparing all pairs: cut the 64 bits
into three segments and leave out the one with most errors, and the other two
have at most one error each. The perfect Golay code maps a segment to its
nearest codeword; a segment near the edge between codewords gets the indices
of all codewords that a neighbour one bit away may decode to. Documents that
share a pair of indices are compared, and only true links leave the join.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import components, ready, stored

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
POLYNOMIAL = 0xC75                        # generates the (23, 12) Golay code
VOTES = 1 << 15                           # shingles counted at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash over XXH64 (seed 42) of the text's word shingles.

    A-Z are lower-cased; ASCII white space separates words. A text with fewer
    words than a shingle counts as one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), VOTES):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[k:k + VOTES], ends[k:k + VOTES])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the code's polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ POLYNOMIAL << (bit - 11), rest)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each remainder, the error patterns of the codewords to index; unused places repeat the nearest.

    The nearest codeword is at most three bits away. At exactly three, five
    more lie four bits away, and a neighbour of the word may decode to them.
    """
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for rest, pattern in zip(_remainder(patterns).tolist(), patterns.tolist()):
            table[rest, used[rest]] = pattern
            used[rest] += 1
    return np.where(table < 0, table[:, :1], table)


def codeword_indices(segment: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords near each segment, the nearest first."""
    return (segment.astype(np.int64)[:, None] ^ _errors()[_remainder(segment)]) >> 11


def link_keys(prints: np.ndarray) -> list[np.ndarray]:
    """Distinct keys of each fingerprint; two at most three bits apart share one at least."""
    near = [codeword_indices((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)) for at, width in SEGMENTS]
    parts = []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        parts += [pair << 24 | near[i] << 12 | near[j][:, :1], pair << 24 | near[i][:, :1] << 12 | near[j]]
    return [np.unique(row) for row in np.concatenate(parts, axis=1)]


def near_prints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` has each fingerprint ``fp`` once, with one id as ``first``.
    A fingerprint gets dozens of keys, which Spark's size estimates do not
    count, so the keyed tables are always joined by a shuffle, never broadcast.
    """
    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(link_keys(values.to_numpy().astype(np.int64).view(np.uint64)))

    keyed = distinct.where("first IS NOT NULL").select("fp", "first", F.explode(keys("fp")).alias("key"))
    left, right = keyed.alias("l"), keyed.hint("merge").alias("r")
    near = (F.col("l.key") == F.col("r.key")) & (F.col("l.fp") < F.col("r.fp")) & (
        F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits)
    return left.join(right, near).select(F.col("l.first").alias("a"), F.col("r.first").alias("b"))


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate class of every row.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the
    smallest id reachable over links of at most ``max_bits`` (0 to 3)
    differing bits, itself included. Null and empty texts have fingerprint
    zero and link like any other. Equal fingerprints are collapsed before
    the search, so copies add no work. Rows without an id get the class of
    their fingerprint, null if no row of the class has an id.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    rows = stored(ready(docs).select(F.col(id_col).alias("doc_id"), prints(F.col(text_col)).alias("fp")))
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    classes = distinct.join(components(near_prints(distinct, max_bits)), distinct["first"] == F.col("node"), "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "first").alias("component_id"))
    return rows.join(classes, rows["fp"] == classes["_fp"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """``docs`` without the rows whose class has a smaller id; rows without an id stay."""
    classes = simhash_duplicates(docs, id_col, text_col, shingle, max_bits)
    gone = classes.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
