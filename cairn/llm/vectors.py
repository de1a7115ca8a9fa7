"""Near-duplicate vectors through a robust-pruned flat neighbour graph.

Vectors of one label are split into overlapping shards of bounded size, so
that everything a vector may link to lies in its home shard. Each shard links
its vectors to near and some far ones and prunes links that a shorter way
replaces; a vector that lies in several shards keeps the links of all. The
search walks from the shards' medoids towards each vector, then spreads over
everything within the wanted similarity and checks each pair it meets in
double precision. Vectors that no split can separate are compared in full, as
pairs of blocks over many tasks. Recall is measured on one id in a hundred
against a full comparison, by link and by vector. The graph is built wider if
either falls short, and gives way to full comparisons if that does not help.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import components, ready, stored

log = logging.getLogger(__name__)

SHARD = 8192      # vectors in a shard that is searched by its graph, at most
BLOCK = 4096      # vectors on each side of a full comparison, about
BATCH = 128       # vectors searched or compared at a time
PIVOTS = 16       # shards made of one at a time, about
FAR = 12          # random vectors offered to each node as long links
MEDOIDS = 8       # entry points of a shard
ALPHA = 1.2       # a link goes if another is that many times nearer to its end
SLACK = 0.03      # the search also crosses vectors this far below the limit
AUDITED = 100     # the links of ids divisible by this are counted in full
RECALL = 0.95     # least share of those links to find


def units(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def graph(x: np.ndarray, width: int) -> list[np.ndarray]:
    """Neighbours of each row: the pruned links to near and far rows, and their reverses."""
    n, draw = len(x), np.random.default_rng(0)
    near = min(width, n - 1)
    links: list[list[int]] = [[] for _ in range(n)]
    for at in range(0, n, 512):
        rows = np.arange(at, min(at + 512, n))
        close = x[rows] @ x.T
        close[np.arange(len(rows)), rows] = -9
        pool = np.argpartition(-close, near - 1, axis=1)[:, :near] if near else np.zeros((len(rows), 0), int)
        pool = np.concatenate([pool, draw.integers(0, n, (len(rows), FAR))], axis=1)
        pool = np.take_along_axis(pool, np.argsort(-np.take_along_axis(close, pool, 1), axis=1), 1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(close, pool, 1), 0))
        between = np.sqrt(np.maximum(2 - 2 * np.einsum("ipd,iqd->ipq", x[pool], x[pool]), 0))
        open_ = pool != rows[:, None]
        for k in range(pool.shape[1]):
            kept = open_[:, k]
            for i in np.flatnonzero(kept):
                links[rows[i]].append(int(pool[i, k]))
                links[pool[i, k]].append(int(rows[i]))
            open_ &= ~(kept[:, None] & (ALPHA * between[:, k] <= away) & (np.arange(pool.shape[1]) > k))
    return [np.unique(np.array(v, int)) for v in links]


def merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets that the links from ``a`` to ``b`` connect; ``root`` names the first member of each row's set."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    return root


def search(x: np.ndarray, neighbours: list[np.ndarray], home: np.ndarray,
           least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, row) with cosine at least ``least``, for some of the queries in ``home`` at a time."""
    n = len(x)
    size = np.array([len(v) for v in neighbours])
    first, flat = np.cumsum(size) - size, np.concatenate([*neighbours, np.zeros(0, int)]).astype(int)

    def spread(q, node):
        count = size[node]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(q, count), flat[np.repeat(first[node], count) + step]

    centres = np.unique(np.argmax(x[np.linspace(0, n - 1, min(MEDOIDS, n)).astype(int)] @ x.T - 9 * np.eye(n)[
        np.linspace(0, n - 1, min(MEDOIDS, n)).astype(int)], axis=1)) if n > 1 else np.zeros(1, int)
    for at in range(0, len(home), BATCH):
        rows, found = home[at:at + BATCH], []
        goal = x[rows]
        to = goal @ x[centres].T
        node, best = centres[to.argmax(axis=1)], to.max(axis=1)
        moving = np.arange(len(rows))
        while len(moving):
            q, near = spread(moving, node[moving])
            value = np.einsum("ij,ij->i", goal[q], x[near])
            order = np.lexsort((value, q))
            tops = order[np.flatnonzero(np.diff(q[order], append=-1))]
            better = tops[value[tops] > best[q[tops]] + 1e-12]
            moving = q[better]
            node[moving], best[moving] = near[better], value[better]
        seen = np.zeros((len(rows), n), bool)
        q, near = np.arange(len(rows)), node
        q, near = np.concatenate([q, np.arange(len(rows))]), np.concatenate([near, rows])
        while len(q):
            q, near = np.divmod(np.unique(q * n + near), n)
            new = ~seen[q, near]
            q, near = q[new], near[new]
            seen[q, near] = True
            value = np.einsum("ij,ij->i", goal[q], x[near])
            hit = value >= least
            found.append((rows[q[hit]], near[hit]))
            q, near = q[value >= least - SLACK], near[value >= least - SLACK]
            if size[near].sum() > len(rows) * n // 4:  # a full comparison costs less than walking on
                q, near = np.nonzero(goal @ x.T >= least)
                found = [(rows[q], near)]
                break
            q, near = spread(q, near)
        q, near = (np.concatenate(v) for v in zip(*found))
        yield q[q != near], near[q != near]


def shards(points: DataFrame, most: int, least: float) -> DataFrame:
    """Give each vector its home shard, and a copy in every shard where it may link to a home vector.

    Adds ``shard``, ``home`` (true in exactly one shard of a vector) and
    ``whole``. Shards over ``most`` vectors are split around some of their own
    vectors. Those that a split would mostly copy stay as they are and have
    ``whole`` set.

    A vector at home with pivot p is no nearer to another pivot q, so whatever
    links to it lies at most the length of a link beyond the border of p and q.
    """
    reach = np.sqrt(max(2 - 2 * least, 0)) + 1e-6

    @F.pandas_udf("array<int>")
    def nearest(shard: pd.Series, vectors: pd.Series, among: pd.Series) -> pd.Series:
        result: list[list[int] | None] = [None] * len(shard)
        for rows in shard.groupby(shard).indices.values():
            if among.iloc[rows[0]] is None:
                continue
            p = units(pd.Series(list(among.iloc[rows[0]])))
            apart = []
            for i in range(len(p)):  # pivots of one clump would only tear it apart
                if all(np.linalg.norm(p[i] - p[j]) > 4 * reach for j in apart):
                    apart.append(i)
            p = p[apart]
            border = reach * np.linalg.norm(p[:, None] - p, axis=2)
            for at in range(0, len(rows), 1024):
                some = rows[at:at + 1024]
                close = units(vectors.iloc[some]) @ p.T
                inside = (close[:, :, None] - close[:, None] >= -border).all(axis=2)
                for row, first, others in zip(some, close.argmax(axis=1), inside):
                    others[first] = False
                    result[row] = [int(first), *np.flatnonzero(others).tolist()]
        return pd.Series(result, dtype=object)

    out = points.withColumns({"shard": F.col("label").cast("string"), "home": F.lit(True), "whole": F.lit(False)})
    for level in count():
        sizes = out.where("NOT whole").groupBy("shard").agg(F.count("*").alias("n"), F.count_if("home").alias("own"))
        big = sizes.where((F.col("n") > most) & (F.col("own") > 0))
        if big.isEmpty():
            return out
        chance = F.pmod(F.xxhash64("vec_id", F.lit(level)), F.lit(1 << 30)) / (1 << 30)
        pivots = stored(out.join(big, "shard").where(chance < F.lit(PIVOTS) / F.col("n")).groupBy("shard", "n", "own").agg(
            F.sort_array(F.collect_list("embedding")).alias("pivots")))
        dealt = stored(out.join(pivots.select("shard", "pivots"), "shard", "left").withColumn(
            "at", nearest("shard", "embedding", "pivots")).drop("pivots"))
        parts = dealt.select("shard", "home", F.posexplode("at").alias("nth", "part")).groupBy("shard", "part").agg(
            F.count("*").alias("rows"), F.count_if(F.col("home") & (F.col("nth") == 0)).alias("parted"))
        useful = parts.groupBy("shard").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("parted")).alias("work")).join(
            pivots, "shard").where("rows <= 2 * n AND work <= 0.7 * n * own").select("shard", F.lit(True).alias("split"))
        empty = parts.where("parted = 0").select(F.concat_ws(".", "shard", "part").alias("shard"))
        split = F.coalesce("split", F.lit(False))
        out = stored(dealt.join(big.select("shard", F.lit(True).alias("big")), "shard", "left").join(useful, "shard", "left").select(
            *points.columns, "shard", "home", (F.col("whole") | (F.col("big").isNotNull() & ~split)).alias("whole"),
            split.alias("split"), F.posexplode(F.when(split, F.col("at")).otherwise(F.array(F.lit(0)))).alias("nth", "part")).select(
            *points.columns, F.when(F.col("split"), F.concat_ws(".", "shard", "part")).otherwise(F.col("shard")).alias("shard"),
            (F.col("home") & (F.col("nth") == 0)).alias("home"), "whole").join(empty, "shard", "left_anti"))


def compared(asked: DataFrame, rows: DataFrame, group: str, least: float) -> DataFrame:
    """Compare each vector of ``asked`` with all ``rows`` of its group, as pairs of blocks in separate tasks.

    Returns vec_id, n (vectors linked, copies included), other (one id
    connected to it) and home (true for the rows of ``asked``), with a row for
    each block that a vector was compared with.
    """
    sizes = asked.groupBy(group).agg((F.floor(F.count("*") / BLOCK) + 1).alias("down")).join(
        rows.groupBy(group).agg((F.floor(F.count("*") / BLOCK) + 1).alias("across")), group)
    columns = [F.col(group).alias("group"), "vec_id", "embedding", "copies"]

    def dealt(side: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        return side.join(sizes, group).select(
            *columns, F.lit(asks).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        order = np.argsort(~asks, kind="stable")
        x, ids, copies = units(block["embedding"])[order], block["vec_id"].to_numpy()[order], block["copies"].to_numpy()[order]
        m, n, root = int(asks.sum()), np.zeros(len(ids), int), np.arange(len(ids))
        for at in range(0, m, BATCH):
            top = min(at + BATCH, m)
            hit = (x[at:top] @ x[m:].T >= least) & (ids[at:top, None] != ids[m:])
            n[at:top] = hit @ copies[m:]
            q, other = np.nonzero(hit)
            root = merged(root, q + at, other + m)
        found = pd.DataFrame({"vec_id": ids, "n": n, "other": ids[root], "home": np.arange(len(ids)) < m})
        return found[found["home"] | (root != np.arange(len(ids)))]

    both = dealt(asked, True, "down", "across").unionByName(dealt(rows, False, "across", "down"))
    return both.groupBy("group", "down", "across").applyInPandas(compare, "vec_id long, n long, other long, home boolean")


def linked(placed: DataFrame, least: float, width: int) -> DataFrame:
    """Links of every distinct vector by the graphs of its shards, in the form of ``compared``."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids, "near": [ids[v] for v in graph(units(group["embedding"]), width)]})

    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
        near = []
        for v in group["near"]:
            at = np.minimum(np.searchsorted(ids, v), len(ids) - 1)
            near.append(at[ids[at] == v])
        n, root = np.zeros(len(ids), int), np.arange(len(ids))
        for q, other in search(units(group["embedding"]), near, np.flatnonzero(group["home"]), least):
            n += np.bincount(q, copies[other], len(ids)).astype(int)
            root = merged(root, q, other)
        return pd.DataFrame({"vec_id": ids, "n": n, "other": ids[root], "home": group["home"]})

    lists = placed.groupBy("shard").applyInPandas(build, "vec_id long, near array<long>")
    union = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return placed.join(union, "vec_id").groupBy("shard").applyInPandas(
        find, "vec_id long, n long, other long, home boolean")


def recall(links: DataFrame, true: DataFrame) -> tuple[float, float]:
    """Share of true links found: of all links, and on average of a vector's links.

    ``true`` has the full counts of the audited vectors: vec_id, wanted.
    """
    found = links.where("home").groupBy("vec_id").agg(F.sum("n").alias("n")).join(true.where("wanted > 0"), "vec_id")
    got = F.least("n", "wanted")
    return tuple(1.0 if v is None else v for v in found.agg(F.sum(got) / F.sum("wanted"), F.avg(got / F.col("wanted"))).first())


def vector_duplicates(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", shard: int = SHARD) -> DataFrame:
    """Link vectors of equal label with cosine of at least ``least``.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest id reachable by links, itself included) and kept (whether it is
    its own component's id), one row per input row. Vectors that are null, zero
    or hold a null or non-finite component link with nothing, nor do those
    without a label or id. Equal vectors are searched once, so a vector copied
    very often costs no more than one. Rows that repeat an id count as copies.
    """
    rows = ready(vectors).select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                                 F.col(vector_col).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    good = rows.where(usable & F.col("vec_id").isNotNull())
    points = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                                                           F.bool_or(F.col("vec_id") % AUDITED == 0).alias("audited")))
    placed = stored(shards(points, shard, least))
    whole, parted = placed.where("whole"), placed.where("NOT whole")
    full = stored(compared(whole.where("home"), whole, "shard", least))
    true = stored(compared(points.where("audited"), points, "label", least).where("home").groupBy("vec_id").agg(
        F.sum("n").alias("wanted")))
    for width in (32, 64, 128):
        links = stored(linked(parted, least, width).union(full))
        by_link, by_vector = recall(links, true)
        log.info("graph of width %d: %.4f of the links found, %.4f of a vector's links", width, by_link, by_vector)
        if min(by_link, by_vector) >= RECALL:
            break
    else:
        links = stored(compared(placed.where("home"), placed, "shard", least))
    classes = components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    found = points.join(links.where("home").groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id").join(
        classes, F.col("vec_id") == F.col("node"), "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_vector"),
        (F.col("n") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_vector")) & F.col("vec_id").isNotNull()
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
