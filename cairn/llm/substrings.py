"""Remove passages that stand in more than one place, whole documents or not.

A byte goes if some string of ``length`` bytes around it also starts anywhere
else. Comparing the suffixes at all positions would move many times the text,
so suffixes are compared at chosen places first. Prefix sums of a polynomial
hash give the hash of any substring in one step. In every window of ``length``
bytes the substring with the smallest hash is its anchor; equal windows have
equal anchors, and neighbouring windows mostly share one.

1. Windows that share an anchor form a run. Runs whose anchor stands nowhere
   else hold no repeated window.
2. Runs equal as a whole (same anchor, same two independent 64-bit hashes of
   their bytes) are repeated throughout.
3. Only runs with a repeated anchor in unlike surroundings are compared window
   by window: their suffixes are sorted by hash, and the bytes of neighbours
   that seem equal are compared. An anchor with more surroundings than one
   task should hold has its windows counted by hash over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import ready, stored

ANCHOR = 50           # bytes of an anchor
CHUNK = 1 << 17       # bytes hashed at a time
PLACE = np.uint64(CHUNK - 1)
PER_GROUP = 4000      # contexts compared together, about; an anchor with more is spread over all tasks


@lru_cache(maxsize=4)
def _powers(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte, powers of an odd base and of its inverse modulo 2**64."""
    draw = np.random.default_rng(seed)
    values = draw.integers(1, 1 << 63, 256, dtype=np.uint64)
    base = int(draw.integers(1, 1 << 62)) * 2 + 1
    up, down = np.full(CHUNK + 1, base, np.uint64), np.full(CHUNK + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return values, np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashed:
    """Hashes of substrings of up to ``CHUNK`` bytes, from prefix sums."""

    def __init__(self, data: np.ndarray, seed: int):
        values, up, self.down = _powers(seed)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def runs(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of window starts that share an anchor.

    Returns first start, last start, anchor hash, hash of the bytes the
    windows cover, whether the anchor stands in the run more than once, and a
    second hash of the bytes.
    """
    out = []
    for at in range(0, max(len(data) - length + 1, 0), CHUNK - length + 1):
        part = data[at:at + CHUNK]
        hashed, wide = Hashed(part, 1), length - ANCHOR + 1
        places = np.arange(len(part) - ANCHOR + 1)
        grams = hashed.of(places, places + ANCHOR)
        order = np.full(-(-len(grams) // wide) * wide, ~np.uint64(0))
        order[:len(grams)] = grams & ~PLACE | places.astype(np.uint64)
        table = order.reshape(-1, wide)
        right = np.minimum.accumulate(table, axis=1).ravel()
        left = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - length + 1
        anchor = (np.minimum(left[:n], right[wide - 1:wide - 1 + n]) & PLACE).astype(np.int64)
        moved = np.flatnonzero(np.diff(anchor, prepend=-1))
        value = grams[anchor[moved]]
        first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
        many = np.diff(np.append(first, len(moved))) > 1
        start = moved[first]
        last = np.append(start[1:], n) - 1
        pieces = (last - start) // wide + 1
        which = np.repeat(np.arange(len(start)), pieces)
        start = start[which] + (np.arange(len(which)) - (np.cumsum(pieces) - pieces)[which]) * wide
        last = np.minimum(start + wide - 1, last[which])
        out.append([start + at, last + at, value[first][which], hashed.of(start, last + length), many[which],
                    Hashed(part, 2).of(start, last + length)])
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, t) for t in (
        int, int, np.uint64, np.uint64, bool, np.uint64)]


def repeated_windows(contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each context that stands elsewhere in ``contexts`` too, or -1.

    The suffixes at all window starts are sorted by the hash of their first
    ``length`` bytes, so equal ones become neighbours. The bytes of the
    windows found are compared with their neighbours'; if two differ, the sort
    is repeated with another hash.
    """
    count = np.array([len(c) - length + 1 for c in contexts])
    which = np.repeat(np.arange(len(contexts)), count)
    at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    for seed in range(2, 100):
        value = np.concatenate([Hashed(np.frombuffer(c, np.uint8), seed).of(np.arange(n), np.arange(n) + length)
                                for c, n in zip(contexts, count)])
        order = np.argsort(value, kind="stable")
        same = np.flatnonzero(value[order][1:] == value[order][:-1])
        twin = np.full(len(value), -1)
        twin[order[same]], twin[order[same + 1]] = order[same + 1], order[same]
        found = np.flatnonzero(twin >= 0)
        low, high = np.full(len(contexts), -1), np.full(len(contexts), -1)
        low[which[found[::-1]]], high[which[found]] = found[::-1], found
        ends = np.concatenate([low[low >= 0], high[high >= 0]])
        if all(contexts[which[i]][at[i]:at[i] + length] == contexts[which[j]][at[j]:at[j] + length]
               for i, j in zip(ends.tolist(), twin[ends].tolist())):
            return np.where(low >= 0, at[low], -1), np.where(high >= 0, at[high], -1)
    raise RuntimeError("no hash tells the windows apart")


def spread_windows(contexts: DataFrame, length: int) -> DataFrame:
    """First and last repeated window of each context, for any number of contexts: key, start, last.

    ``contexts`` has key, start and data. Windows are counted by hash first;
    the bytes of those that seem repeated are counted too, so that windows
    which only share a hash stay.
    """
    @F.pandas_udf("array<long>")
    def hashes(data: pd.Series) -> pd.Series:
        return pd.Series([Hashed(np.frombuffer(d, np.uint8), 2).of(np.arange(n), np.arange(n) + length).view(np.int64)
                          for d in data for n in [len(d) - length + 1]], dtype=object)

    windows = contexts.select("key", "start", F.posexplode(hashes("data")).alias("at", "hash"))
    twice = stored(windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    places = windows.join(twice, "hash").groupBy("key", "start").agg(F.collect_list("at").alias("places"))
    found = stored(contexts.join(places, ["key", "start"])).select("key", "start", "data", F.explode("places").alias("at"))
    found = found.select("key", "start", "at", F.expr(f"substring(data, at + 1, {length})").alias("window"))
    single = stored(found.groupBy("window").agg(F.count("*").alias("n")).where("n = 1").select("window"))
    if not single.isEmpty():
        found = found.join(single, "window", "left_anti")
    return found.groupBy("key", "start").agg(F.min("at").alias("first"), F.max("at").alias("final")).select(
        "key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("final")).alias("last"))


def cut(text: str | None, spans: list | None) -> tuple[bytes, int, int]:
    """UTF-8 bytes of ``text`` without the spans, the number of bytes removed and of maximal runs."""
    data = (text or "").encode("utf-8", "replace")
    kept, at, removed, joined = [], 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in ([] if spans is None else spans)):
        if start > at or not joined:
            kept.append(data[at:start])
            joined += 1
            at = start
        removed += max(end - at, 0)
        at = max(at, end)
    return b"".join([*kept, data[at:]]), removed, joined


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Byte ranges covered by repeated windows: key, start, end. ``texts`` has key (long) and text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column(0).to_numpy(), []
            for key, text in zip(keys, batch.column(1)):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
                if len(data) >= length:
                    parts = runs(data, length)
                    found.append([np.full(len(parts[0]), key), *parts])
            if found:
                key, start, last, gram, content, many, second = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(start.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array(gram.view(np.int64)), pa.array(content.view(np.int64)), pa.array(many),
                     pa.array(second.view(np.int64))],
                    ["key", "start", "last", "gram", "content", "many", "second"])

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, places in zip(batch["key"], batch["text"], batch["places"]):
                data = (text or "").encode("utf-8", "replace")
                rows += [(p["group"], key, p["start"], data[p["start"]:p["last"] + length]) for p in places]
            yield pd.DataFrame(rows, columns=["group", "key", "start", "data"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first, last = repeated_windows(group["data"].tolist(), length)
        return pd.DataFrame({"key": group["key"], "start": group["start"] + first, "last": group["start"] + last})[first >= 0]

    found = texts.select("key", "text").mapInArrow(
        find, "key long, start int, last int, gram long, content long, many boolean, second long")
    grams = found.groupBy("gram").agg(F.count("*").alias("rows"), F.min("content").alias("low"),
                                      F.max("content").alias("high"), F.min("second").alias("low2"),
                                      F.max("second").alias("high2"), F.bool_or("many").alias("self"))
    again = grams.where("rows > 1 OR self").select("gram", F.expr("low != high OR low2 != high2 OR rows = 1").alias("unlike"))
    hits = stored(found.join(again, "gram").select("key", "start", "last", "gram", "content", "second", "unlike"))
    alike = hits.where("unlike").groupBy("gram", "content", "second").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "last")).alias("one"))
    alike = stored(alike)
    whole = hits.where("NOT unlike").select("key", "start", "last").union(
        hits.where("unlike").join(alike.where("n > 1"), ["gram", "content", "second"]).select("key", "start", "last"))
    groups = alike.count() // PER_GROUP + 1
    crowded = stored(alike.groupBy("gram").agg(F.count("*").alias("contexts")).where(F.col("contexts") > PER_GROUP).select("gram"))

    def contexts(chosen: DataFrame) -> DataFrame:
        place = F.struct("one.start", "one.last", F.pmod("gram", F.lit(groups)).alias("group"))
        places = chosen.groupBy("one.key").agg(F.collect_list(place).alias("places"))
        return texts.join(places, "key").mapInPandas(surroundings, "group long, key long, start int, data binary")

    if crowded.isEmpty():
        some = contexts(alike).groupBy("group").applyInPandas(compare, "key long, start int, last int")
    else:
        some = contexts(alike.join(F.broadcast(crowded), "gram", "left_anti")).groupBy("group").applyInPandas(
            compare, "key long, start int, last int")
        many = stored(contexts(alike.join(F.broadcast(crowded), "gram")))
        some = some.union(spread_windows(many, length))
    return whole.union(some).select("key", "start", (F.col("last") + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Both places count, in one document or in two; strings are judged on the
    input and never cross documents. Returns doc_id, kept (the remaining
    bytes), n_bytes, n_removed and n_spans (maximal removed runs), one row per
    input row. Null texts count as empty. Rows that repeat a text of at least
    ``length`` bytes lose all of it, whatever their ids.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    texts = ready(docs).select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"),
                               F.col(text_col).alias("text"))
    spans = repeated_spans(texts, length).groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def rest(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = [cut(t, s) for t, s in zip(text, places)]
        return pd.DataFrame([(k, len(k) + r, r, n) for k, r, n in rows],
                            columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, "key", "left").select("doc_id", rest("text", "spans").alias("r")).select("doc_id", "r.*")
