"""Align the tokens that two tokenizers make of the same texts.

After both have encoded a text, their tokens are cut where a token of each
ends at the same byte and the next token of each starts with a space. The
windows between these anchors are short and come back all the time, so their
alignment is worked out once for each pair of id tuples and remembered.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import ready
from cairn.llm.memo import Memo
from cairn.llm.tokens import BLANK, SIGNS, WORD, Encoder
from cairn.session import run_folder

AT_ONCE = 2_000_000   # bytes of text aligned together; a longer text stands alone
JOINED = 2000         # words per call of a tokenizer
KNOWN = 400_000       # words and windows that a worker remembers
SECOND = np.uint32(1 << 31)  # marks ids of the second tokenizer in a window's key


class Side:
    """The bytes of each id of one tokenizer."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pa.array(pieces, pa.large_binary())
        self.size = np.array([len(p) for p in pieces], np.int64)
        self.spaced = np.array([p.startswith(b" ") for p in pieces])


class ByteLevel(Side):
    """A byte-level vocabulary of the tokenizers library; strings of special tokens count as text."""

    def __init__(self, vocabulary: str):
        self.encoder = Encoder(vocabulary, special_as_text=True)
        byte, names = {s: b for b, s in SIGNS.items()}, self.encoder.tokenizer
        names = [names.id_to_token(i) or "" for i in range(names.get_vocab_size())]
        super().__init__([bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names])

    def piece_ids(self, pieces: pa.Array) -> pa.Array:
        ids, bounds = self.encoder.encode(pieces)
        return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(ids))


class Pieces(Side):
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_proto=model)
        super().__init__([bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else
                          m.id_to_piece(i).replace("▁", " ").encode() for i in range(m.vocab_size())])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """A text that starts with a space gives it up for the model's own; else that one is taken off again."""
        own = [t.startswith(" ") for t in texts]
        ids = self.model.encode([t[1:] if o else t for t, o in zip(texts, own)], num_threads=1)
        return [np.array(i if o else i[1:], np.uint32) for i, o in zip(ids, own)]

    def piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece; words that start with their only space are encoded together."""
        plain = pc.match_substring_regex(pieces, f"^ {WORD}+$").to_numpy(zero_copy_only=False)
        words = pieces.filter(pa.array(plain)).to_pylist()
        parts, lens = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(words), JOINED):
            part = words[k:k + JOINED]
            ids = self.encode(["".join(part)])[0]
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) != len(part):
                own = self.encode(part)
                ids, starts = np.concatenate(own), np.cumsum([0, *map(len, own[:-1])])
            parts.append(ids)
            lens.append(np.diff(starts, append=len(ids)))
        single = self.encode(pieces.filter(pa.array(~plain)).to_pylist())
        ends = np.cumsum(np.concatenate([[0], *lens, [len(x) for x in single]])).astype(np.int64)
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]), kind="stable")
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, *single]))).take(pa.array(order))


def _content(values: pa.Array) -> memoryview:
    """All bytes of a large binary array, end to end."""
    at = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return memoryview(values.buffers()[2] or b"")[at[0]:at[-1]]


class Aligner:
    """Encodes texts with both tokenizers and aligns them, remembering words and windows."""

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.sides = ByteLevel(first), Pieces(second)
        self.words, self.windows = Memo(self._encode, KNOWN), Memo(self._align, KNOWN)

    def _encode(self, words: pa.Array) -> list[pa.Array]:
        """Ids of each word by both tokenizers, and whether both give its bytes back."""
        texts, found, same = words.cast(pa.large_string()), [], np.ones(len(words), bool)
        for side in self.sides:
            ids = side.piece_ids(texts)
            found.append(ids)
            back = side.pieces.take(ids.flatten())
            if _content(back) != _content(words):
                cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())]).astype(np.int32)
                own = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), back), pa.scalar(b"", pa.large_binary()))
                same &= pc.equal(own, words).to_numpy(zero_copy_only=False)
        return [*found, pa.array(same)]

    def _align(self, keys: pa.Array) -> list[pa.Array]:
        """Written groups, number of groups and linked id pairs of each window."""
        bounds = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset:keys.offset + len(keys) + 1] // 4
        flat = np.frombuffer(keys.buffers()[2] or b"", np.uint32)[bounds[0]:bounds[-1]]
        window = np.repeat(np.arange(len(keys)), np.diff(bounds))
        second = flat >= SECOND
        a, b = flat[~second], flat[second] & ~SECOND
        ends = [np.cumsum(side.size[ids]) for side, ids in zip(self.sides, (a, b))]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        firsts = [np.searchsorted(g, np.arange(len(shared) + 1)) for g in group]
        texts = [pc.binary_join(pa.ListArray.from_arrays(pa.array(f.astype(np.int32)), pa.array(ids).cast(pa.string())), ",")
                 for f, ids in zip(firsts, (a, b))]
        own = window[~second]
        of_group = np.searchsorted(own[firsts[0][:-1]], np.arange(len(keys) + 1))
        written = pc.binary_join(pa.ListArray.from_arrays(
            pa.array(of_group.astype(np.int32)), pc.binary_join_element_wise(*texts, "|")), ";")
        times = np.diff(firsts[1])[group[0]]
        upto = np.cumsum(times)
        partner = np.repeat(firsts[1][group[0]] - (upto - times), times) + np.arange(int(times.sum()))
        pairs = (np.repeat(a, times).astype(np.int64) << 32) | b[partner]
        links = np.concatenate([[0], upto])[np.searchsorted(own, np.arange(len(keys) + 1))]
        return [written.cast(pa.large_string()), pa.array(np.diff(of_group)),
                pa.LargeListArray.from_arrays(pa.array(links), pa.array(pairs))]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Texts cut before words, and each text's first piece. Neither tokenizer joins across such a cut."""
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        before, after = np.roll(data, 1), np.roll(data, -1)
        cut = ((data == 32) & (before != 32) | (data == 10)) & ~BLANK[after]
        cut[bounds[1:] - 1] = False
        cut[bounds[:-1]] = True
        at = np.append(np.flatnonzero(cut), len(data))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
        return words.dictionary_encode(), np.searchsorted(at, bounds)

    def align(self, texts: pa.Array):
        """Align texts that are not empty.

        Returns, each with one entry per text: whether both tokenizers give
        the text back, numbers of first and second tokens, groups and links,
        and the written groups; then all linked pairs and where each text's
        pairs start.
        """
        spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
        words, first = self._cut(spaced)
        (a, b, same), rows = self.words.find(words)
        ok = np.logical_and.reduceat(same.to_numpy(zero_copy_only=False)[rows], first[:-1])
        rows = rows[np.repeat(ok, np.diff(first))]
        count = np.where(ok, np.diff(first), 0)
        row_ends = np.concatenate([[0], np.cumsum(count)])
        ids, ends, text_ends = [], [], []
        for side, lists in zip(self.sides, (a, b)):
            taken = lists.take(pa.array(rows))
            ids.append(taken.flatten().to_numpy())
            text_ends.append(np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy())])[row_ends])
            ends.append(np.cumsum(side.size[ids[-1]]))
        length = int(ends[0][-1]) + 1 if len(rows) else 1
        # An anchor: both have a token ending here, and both next tokens start with a space or a new text.
        anchor = np.ones(length, bool)
        for side, i, e, stop in zip(self.sides, ids, ends, text_ends):
            mark = np.zeros(length, bool)
            follows = np.append(side.spaced[i[1:]], True) if len(i) else np.zeros(0, bool)
            follows[stop[1:][np.diff(stop) > 0] - 1] = True
            mark[e[follows]] = True
            anchor &= mark
        places = np.flatnonzero(anchor)
        window = [np.searchsorted(places, e) for e in ends]
        sizes = [np.bincount(w, minlength=len(places)) for w in window]
        upto = [np.concatenate([[0], np.cumsum(s)]) for s in sizes]
        keys = np.zeros(len(ids[0]) + len(ids[1]), np.uint32)
        keys[np.arange(len(ids[0])) + upto[1][window[0]]] = ids[0]
        keys[np.arange(len(ids[1])) + upto[0][window[1] + 1]] = ids[1] | SECOND
        offsets = 4 * (upto[0] + upto[1])
        tuples = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])
        (written, groups, links), rows = self.windows.find(tuples.dictionary_encode())
        # Windows never cross texts: count those of each text.
        bounds = np.searchsorted(upto[0], text_ends[0])
        taken = links.take(pa.array(rows))
        link_ends = np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy())])[bounds]
        n_groups = np.concatenate([[0], np.cumsum(groups.to_numpy()[rows])])[bounds]
        own = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), written.take(pa.array(rows)))
        joined = pc.binary_join(own, pa.scalar(";", pa.large_string()))
        return (ok, *(np.diff(x) for x in (*text_ends, n_groups, link_ends)), joined, taken.flatten().to_numpy(), link_ends)


@lru_cache(maxsize=1)
def aligner(first: str, second: bytes) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(first, second)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows holding about ``AT_ONCE`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size) // AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


STEP = ("portion long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "places binary, times binary, pairs array<long>, docs array<int>")


def align_tokens(docs: DataFrame, first: str, second: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every whole text as ``first`` and ``second`` tokenize it, and weigh its links by the whole corpus.

    ``first`` is the JSON text of a byte-level vocabulary, ``second`` a
    sentencepiece model. Tokens between two places where both end are a
    group, and all pairs of a group are linked. Returns per row: doc_id, n_a
    and n_b (tokens), n_groups, n_links, n_best (links whose pair is in as
    many documents as any pair of the same first id), count_sum (documents of
    each link's pair, summed) and groups_sha256. Null and empty texts, and
    texts that either tokenizer does not give back byte for byte, count as
    having no tokens. Rows that repeat an id count as documents of their own.

    Texts stay in portions of bounded size that list their distinct pairs
    once. Only these lists are counted and sent back, so the commonest pair
    costs one row per portion, not one per document.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId() << 32, 0
        for batch in _portions(batches):
            texts = batch.column(1).cast(pa.large_string())
            full = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
            some = texts.filter(full)
            size = batch.num_rows
            n, sha, per = np.zeros((4, size), np.int64), np.full(size, "", object), [(b"", b"")] * size
            distinct, docs_of = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(some):
                ok, *counts, written, pairs, bounds = aligner(first, second).align(some)
                rows = np.flatnonzero(full.to_numpy(zero_copy_only=False))
                n[:, rows] = counts
                sha[rows] = [hashlib.sha256(w.as_buffer()).hexdigest() if k else "" for w, k in zip(written, ok)]
                distinct, place = np.unique(pairs, return_inverse=True)
                cell = np.repeat(np.arange(len(rows)), np.diff(bounds)) * max(len(distinct), 1) + place
                cell, times = np.unique(cell, return_counts=True)
                doc, place = np.divmod(cell, max(len(distinct), 1))
                docs_of = np.bincount(place, minlength=len(distinct))
                cuts, place, times = np.searchsorted(doc, np.arange(len(rows) + 1)), place.astype("<i4"), times.astype("<i4")
                for r, a, b in zip(rows, cuts, cuts[1:]):
                    per[r] = place[a:b].tobytes(), times[a:b].tobytes()
            out = pd.DataFrame({"portion": task + number, "doc_id": batch.column(0).to_pandas(types_mapper=pd.ArrowDtype),
                                **dict(zip(("n_a", "n_b", "n_groups", "n_links"), n)), "groups_sha256": sha,
                                "places": [p[0] for p in per], "times": [p[1] for p in per]})
            kinds = pa.schema([*((c, pa.int64()) for c in ("portion", "doc_id", "n_a", "n_b", "n_groups", "n_links")),
                               ("groups_sha256", pa.string()), ("places", pa.binary()), ("times", pa.binary()),
                               ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32()))])
            yield pa.RecordBatch.from_pandas(out.assign(pairs=None, docs=None), kinds, preserve_index=False)
            head = {"portion": task + number, "pairs": distinct, "docs": docs_of.astype(np.int32)}
            yield pa.RecordBatch.from_pylist([head], kinds)
            number += 1
            pa.default_memory_pool().release_unused()

    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "alignment")
    ready(docs).select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, STEP).write.parquet(path)
    lists = spark.read.schema(STEP).parquet(path).where("pairs IS NOT NULL").select("portion", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "p"))
    lists = lists.select("portion", "place", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    totals = lists.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn("a", F.shiftright("pair", 32))
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    totals = totals.join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    counts = lists.join(totals, "pair").select("portion", "place", "total", "best")
    texts = spark.read.schema(STEP).parquet(path).where("pairs IS NULL").drop("pairs", "docs")

    def weigh(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        total, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        total[known["place"]], best[known["place"]] = known["total"], known["best"]
        place, times = (np.frombuffer(b"".join(rows[c]), "<i4").astype(np.int64) for c in ("places", "times"))
        ends = np.cumsum(rows["places"].str.len().to_numpy() // 4)
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * w[place])])[np.concatenate([[0], ends])]) for w in (best, total)]
        return rows.drop(columns=["portion", "places", "times"]).assign(n_best=sums[0], count_sum=sums[1])

    found = texts.groupBy("portion").cogroup(counts.groupBy("portion")).applyInPandas(
        weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
