"""Ranked lexical search: the best documents for each of a set of texts.

Documents are put in an order in which similar ones are neighbours and stored
in slices. In each slice, every term's posting list is cut into blocks of
neighbours, and each block keeps, coordinate by coordinate, the highest value
that a term reaches in any of its documents. A query's product with such a
summary is never below the score of a document in the block, so a block is
skipped only if no document in it can reach the best ones found already.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.common import ready, stored
from cairn.session import run_folder

SLICE = 2048     # documents stored and searched together
BLOCK = 256      # documents of a posting list under one summary
ITEMS = 500      # queries answered in one round
SEEDS = 16       # slices searched first, to start with useful bounds
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and signs beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


class Queries:
    """The texts of one round: terms by number, and how often each text holds them."""

    def __init__(self, texts: list[str | None]):
        counts = [Counter(terms(t)) for t in texts]
        self.number = {t: k for k, t in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.number[t] for t in c], np.int64) for c in counts]
        self.times = [np.array(list(c.values()), np.float64) for c in counts]

    @cached_property
    def asked_with(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each term: the queries that hold it, all their terms, and how often each query holds those."""
        holders: list[list[int]] = [[] for _ in self.number]
        for q, own in enumerate(self.terms):
            for t in own:
                holders[t].append(q)
        found = []
        for own in holders:
            near = np.unique(np.concatenate([self.terms[q] for q in own]))
            times = np.zeros((len(near), len(own)))
            for k, q in enumerate(own):
                times[np.searchsorted(near, self.terms[q]), k] = self.times[q]
            found.append((np.array(own), near, times))
        return found


class Slice:
    """Term values of a few thousand documents, with posting lists in their order."""

    def __init__(self, bounds: np.ndarray, numbers: np.ndarray, values: np.ndarray, width: int):
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.grid = np.zeros((len(bounds) - 1, width))
        self.grid[row, numbers] = values
        order = np.argsort(numbers, kind="stable")
        self.present, first = np.unique(numbers[order], return_index=True)
        self.lists = np.split(row[order], first[1:])

    def summaries(self, queries: Queries) -> bytes:
        """Highest values per block, for the terms that are asked together with the block's own; rounded up."""
        high = self.grid.astype(np.float32)
        high = np.where(high < self.grid, np.nextafter(high, np.float32(np.inf)), high)
        return b"".join(np.maximum.reduceat(high[np.ix_(rows, queries.asked_with[t][1])], np.arange(0, len(rows), BLOCK)).tobytes()
                        for t, rows in zip(self.present, self.lists))

    def candidates(self, queries: Queries, summaries: bytes, least: np.ndarray) -> np.ndarray:
        """Query by document: those in a block that may hold a score of ``least`` or more.

        A query's weakest terms, which together stay below that score, need no look at their lists.
        """
        needed, most = np.zeros((len(least), self.grid.shape[1]), bool), self.grid.max(axis=0)
        for q, own in enumerate(queries.terms):
            top = most[own] * queries.times[q]
            order = np.argsort(top)
            needed[q, own[order[np.cumsum(top[order]) >= least[q]]]] = True
        found, at = np.zeros((len(least), len(self.grid)), bool), 0
        for t, rows in zip(self.present, self.lists):
            own, near, times = queries.asked_with[t]
            blocks = -(-len(rows) // BLOCK)
            used = needed[own, t]
            if used.any():
                top = np.frombuffer(summaries, np.float32, blocks * len(near), at).reshape(blocks, -1)
                hit = top.astype(np.float64) @ times[:, used] >= least[own[used]]
                for k, b in zip(*np.nonzero(hit.T)):
                    found[own[used][k], rows[b * BLOCK:(b + 1) * BLOCK]] = True
            at += 4 * blocks * len(near)
        return found


INDEX = "doc_ids array<long>, bounds array<int>, numbers array<int>, values array<long>, summaries binary"


def _index(docs: DataFrame, queries: Queries, path: str, id_col: str, text_col: str) -> int:
    """Write the slices of all documents that hold a term of ``queries`` to ``path``; returns the documents indexed."""
    number = queries.number
    planes = np.random.default_rng(1).standard_normal((len(number), 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                size, place, own, times = [], [], [], []
                for text in part.column(1):
                    words = terms(text.as_py())
                    held = Counter(filter(number.__contains__, words))
                    ids, n = np.array([number[t] for t in held], np.int32), np.array(list(held.values()), np.int32)
                    side = (np.sqrt(n) @ planes[ids] > 0) if len(ids) else np.zeros(20, bool)
                    size.append(len(words)), own.append(ids), times.append(n), place.append(int(side @ (1 << np.arange(20))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size, pa.int64()), pa.array(place, pa.int32()),
                     pa.array(own, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                    ["doc_id", "n", "place", "numbers", "times"])

    rows = ready(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = stored(rows.mapInArrow(count, "doc_id long, n long, place int, numbers array<int>, times array<int>").where("n > 0"))
    total, length = counted.agg(F.count("*"), F.sum("n")).first()
    held = counted.where(F.size("numbers") > 0)
    weights = np.zeros(len(number), np.int64)
    for t, df in held.select(F.explode("numbers").alias("t")).groupBy("t").count().collect():
        weights[t] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), SLICE):
                part = b.iloc[at:at + SLICE]
                sizes = part["numbers"].str.len().to_numpy()
                ids, tf = (np.concatenate(part[c].tolist()).astype(np.int64) for c in ("numbers", "times"))
                m = np.repeat(25 + part["m"].to_numpy(), sizes)
                values = weights[ids] * ((10 ** 9 * tf) // (1000 * tf + 8 * m))
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                top = Slice(bounds, ids, values, len(number)).summaries(queries)
                keys = [None if pd.isna(d) else int(d) for d in part["doc_id"]]
                yield pd.DataFrame({"doc_ids": [keys], "bounds": [bounds], "numbers": [ids], "values": [values], "summaries": [top]})

    near = held.withColumn("m", F.expr(f"(75 * n * {total}) div {length or 1}")).repartitionByRange(
        "place", F.xxhash64("doc_id", "n")).sortWithinPartitions("place")
    near.select("doc_id", "m", "numbers", "times").mapInPandas(cut, INDEX).write.parquet(path)
    return total


def _search(index: DataFrame, queries: Queries, least: np.ndarray, top: int) -> DataFrame:
    """At most ``top`` documents per query and task that can be among the best: query, doc_id, score."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = least.copy()
        best = pd.DataFrame({"query": np.zeros(0, np.int32), "doc_id": pd.array([], "Int64"), "score": np.zeros(0, np.int64)})
        for b in batches:
            for row in b.itertuples(index=False):
                part = Slice(row.bounds, row.numbers, row.values, len(queries.number))
                mask = part.candidates(queries, row.summaries, floor)
                ids = pd.array([None if d is None or d != d else int(d) for d in row.doc_ids], "Int64")
                new = [best]
                for q in np.flatnonzero(mask.any(axis=1)):
                    rows = np.flatnonzero(mask[q])
                    score = part.grid[np.ix_(rows, queries.terms[q])] @ queries.times[q]
                    good = score >= floor[q]
                    new.append(pd.DataFrame({"query": np.int32(q), "doc_id": ids[rows[good]], "score": score[good].astype(np.int64)}))
                best = pd.concat(new).sort_values(["query", "score", "doc_id"], ascending=[True, False, True])
                best = best[best.groupby("query").cumcount() < top]
                full = best.groupby("query")["score"].agg(["size", "min"])
                full = full[full["size"] == top]
                floor[full.index] = np.maximum(floor[full.index], full["min"])
        yield best

    return index.mapInPandas(find, "query int, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for every text of ``items``: item_id, rank, doc_id, score.

    A document scores by how often it holds the query's terms, their rarity
    and its own length, in whole numbers; only scores above 0 count, and
    equal ones rank by ascending doc_id (null last). Items that repeat both
    id and text count once. Null and empty texts find nothing and are never
    found. Items are answered in rounds of ``ITEMS``, each over all documents.
    """
    spark = docs.sparkSession
    asked = stored(items.select(F.col(item_col).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct())
    rounds = asked.count() // ITEMS + 1
    parts = [_answer(docs, asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == r), top, id_col, text_col)
             for r in range(rounds)]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return found


def _answer(docs: DataFrame, asked: DataFrame, top: int, id_col: str, text_col: str) -> DataFrame:
    spark, rows = docs.sparkSession, asked.collect()
    queries, path = Queries([r["text"] for r in rows]), run_folder(docs.sparkSession, "search")
    kind = dict(asked.dtypes)["item_id"]
    if not queries.number:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    total = _index(docs, queries, path, id_col, text_col)
    index, least = spark.read.schema(INDEX).parquet(path), np.ones(len(rows))
    if total > 2 * SEEDS * SLICE:
        # Ten documents that score this much exist, whichever slices they come from.
        share = SEEDS * SLICE / total
        some = index.where(F.pmod(F.xxhash64("doc_ids"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
        best = _search(some, queries, least, top).toPandas().sort_values("score", ascending=False)
        tenth = best[best.groupby("query").cumcount() == top - 1]
        least[tenth["query"]] = tenth["score"]
    found = _search(index, queries, least, top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)], f"query int, item_id {kind}")
    # One name per query of the round.
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
