"""Frequent itemset and sequence mining.

Transactions are rows ``(tid, items array<string>)`` with sorted, distinct
items. Thresholds are inclusive absolute counts; a fractional support is
turned into ``min_count = ceiling(support * N)`` in exact decimal arithmetic.

* ``fp_growth`` grows itemsets depth first, from the conditional baskets of
  each item.
* ``apriori`` grows itemsets level by level. Each row carries
  an itemset (prefix) and the part of its basket after the prefix's last
  item (suffix), so extending a level is a row-local ``posexplode`` and
  counting is one partial aggregation; baskets are never joined back.
  Levels are checkpointed to the shared checkpoint folder to cut lineage.
* ``mine_closed`` and ``mine_generators`` grow closed sets and minimal
  generators directly, over baskets stored as bitmaps. For a table of
  frequent itemsets that exists already, ``closed_itemsets`` and
  ``minimal_generators`` compare each with its one-item-smaller subsets.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from decimal import ROUND_CEILING, Decimal
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import checkpoint_root, ship_package, spread

# Frequent-itemset tables at most this large are broadcast in joins; the
# count is checked first and larger tables take a shuffle join instead.
BROADCAST_ROWS = 200_000
# Pairs of a node and its ancestor that may travel with the plan (about 2 MB).
LOOKUP_PAIRS = 50_000
# Baskets times frequent items that a task marks at a time.
BLOCK = 1 << 25
CONDITIONAL = pa.schema([("item", pa.int32()), ("others", pa.binary()), ("bits", pa.binary())])


def min_count_for(n: int, support: float) -> int:
    """ceiling(support * n) in exact decimal arithmetic (at least 1)."""
    c = (Decimal(str(support)) * Decimal(n)).to_integral_value(rounding=ROUND_CEILING)
    return max(1, int(c))


def _support_arg(min_count: int, n: int) -> float:
    # MLlib takes ceil(minSupport * n) as its count; aiming half a basket
    # below the integer keeps floating-point rounding from moving it.
    return max(0.0, (min_count - 0.5) / max(n, 1))


def clean_items(items: Column) -> Column:
    """Trim and upper-case codes, drop null and empty ones, dedupe and sort (binary order)."""
    cleaned = F.transform(items, lambda x: F.upper(F.regexp_replace(x, r"^\s+|\s+$", "")))
    kept = F.filter(cleaned, lambda x: x.isNotNull() & (x != ""))
    return F.array_sort(F.array_distinct(kept))


def baskets(df: DataFrame, tid: str = "tid", items: str = "items") -> DataFrame:
    """Transactions as sorted sets; NULL arrays are dropped, empty ones kept."""
    return df.where(F.col(items).isNotNull()).select(F.col(tid).alias("tid"),
                                                     clean_items(F.col(items)).alias("items"))


def baskets_from_long(df: DataFrame, tid: str, item: str) -> DataFrame:
    """Transactions from one row per (tid, item)."""
    return df.groupBy(F.col(tid).alias("tid")).agg(
        F.array_sort(F.collect_set(F.col(item))).alias("items"))


def item_key(items: Column) -> Column:
    return F.array_join(items, ",")


def report(itemsets: DataFrame, n: int) -> DataFrame:
    """(items string, size, freq, support) from (items array, freq)."""
    return itemsets.select(item_key(F.col("items")).alias("items"),
                           F.size("items").cast("int").alias("size"),
                           F.col("freq").cast("long").alias("freq"),
                           (F.col("freq") / F.lit(float(n))).alias("support"))


def fp_growth(tx: DataFrame, min_count: int, n: int | None = None) -> DataFrame:
    """All frequent itemsets (items sorted array, freq) by parallel FP-growth.

    Items are ranked by falling support. The baskets of each item, cut to the
    items ranked before it, go to one task, which grows all itemsets that end
    in the item, depth first. These conditional baskets are bitmaps instead of
    a prefix tree: a bit for each of them and each item, so a task gets at most
    as many bits as the baskets have entries (26 MB for 200 million). ``n`` is
    the number of baskets, if known: with none there is nothing to count.
    """
    spark = tx.sparkSession
    ranked = [] if n == 0 else frequent_item_list(tx, min_count)
    if not ranked:
        return spark.createDataFrame([], "items array<string>, freq bigint")
    ship_package(spark)
    names, size = [item for item, _count in ranked], max(1, BLOCK // len(ranked))

    def deal(batches):
        known = pa.array(names, pa.string())
        for batch in batches:
            for start in range(0, len(batch), size):
                baskets = batch.column(0).slice(start, size)
                codes = pc.fill_null(pc.index_in(pc.list_flatten(baskets), known), -1).to_numpy(zero_copy_only=False)
                held = np.zeros((len(names), len(baskets)), bool)
                held[codes[codes >= 0], pc.list_parent_indices(baskets).to_numpy(zero_copy_only=False)[codes >= 0]] = True
                yield pa.RecordBatch.from_pylist([
                    {"item": i, "others": np.flatnonzero(own.any(axis=1)).astype(np.int32).tobytes(),
                     "bits": np.packbits(own[own.any(axis=1)], axis=1).tobytes()}
                    for i in range(1, len(names)) for own in [held[:i, held[i]]] if own.any()], CONDITIONAL)

    def grow(batches):
        pieces = ((item, np.frombuffer(others, np.int32), np.frombuffer(bits, np.uint8).reshape(len(others) // 4, -1))
                  for batch in batches for item, others, bits in zip(*(c.to_pylist() for c in batch.columns)))
        found = (([names[i] for i in items], freq) for item, own in groupby(pieces, key=itemgetter(0))
                 for items, freq in grown_itemsets(item, [p[1:] for p in own], min_count))
        while rows := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.string())),
                                              pa.array([r[1] for r in rows], pa.int64())], ["items", "freq"])

    dealt = tx.select("items").mapInArrow(deal, "item int, others binary, bits binary")
    larger = dealt.repartition(len(names), "item").sortWithinPartitions("item").mapInArrow(grow, "items array<string>, freq bigint")
    single = spark.createDataFrame([([item], count) for item, count in ranked], "items array<string>, freq bigint")
    # every reader would mine anew, so the itemsets are written once
    return _checkpointed(single.unionByName(larger.select(F.array_sort("items").alias("items"), "freq")))


def grown_itemsets(last: int, pieces: list[tuple[np.ndarray, np.ndarray]], min_count: int) -> Iterator[tuple[list[int], int]]:
    """Frequent itemsets of two items or more that end in ``last``, from its conditional baskets.

    Each piece has the items found in some of the baskets, and for each of
    them a row of bits, one per basket.
    """
    counts = np.zeros(last, np.int64)
    for others, bits in pieces:
        counts[others] += np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    kept = np.flatnonzero(counts >= min_count)
    width = sum(bits.shape[1] for _others, bits in pieces)
    held, at = np.zeros((len(kept), -(-width // 8) * 8), np.uint8), 0
    for others, bits in pieces:
        mine = counts[others] >= min_count
        held[np.searchsorted(kept, others[mine]), at:at + bits.shape[1]] = bits[mine]
        at += bits.shape[1]

    def below(items: list[int], kept: np.ndarray, counts: np.ndarray, held: np.ndarray):
        for k, item in enumerate(kept.tolist()):
            yield [*items, item], int(counts[k])
            if k:
                both = held[:k] & held[k]
                number = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
                more = number >= min_count
                if more.any():
                    yield from below([*items, item], kept[:k][more], number[more], both[more])

    yield from below([last], kept, counts[kept], held.view(np.uint64))


def item_counts(tx: DataFrame) -> DataFrame:
    """(item, n_baskets) for every item of any basket."""
    return tx.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n_baskets"))


def item_universe(tx: DataFrame) -> DataFrame:
    """Distinct items, baskets holding each, and m, their number (on every row)."""
    counts = item_counts(tx)
    m = counts.agg(F.count("*").alias("m"))
    return counts.crossJoin(m)


def frequent_item_list(tx: DataFrame, min_count: int) -> list[tuple[str, int]]:
    """Frequent single items with counts, most frequent first (ties: code ascending).

    The list is small by construction: each frequent item fills at least
    ``min_count`` basket slots, so there are at most (total items)/min_count.
    """
    rows = (item_counts(tx).where(F.col("n_baskets") >= min_count)
            .orderBy(F.desc("n_baskets"), "item").collect())
    return [(r["item"], int(r["n_baskets"])) for r in rows]


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def prune_to_frequent(tx: DataFrame, frequent: list[str]) -> DataFrame:
    """Baskets restricted to frequent items (still sorted)."""
    return tx.select("tid", F.array_intersect(F.col("items"), _literal_array(sorted(frequent))).alias("items"))


def rank_basket_items(tx: DataFrame, min_count: int) -> DataFrame:
    """Each basket's frequent items ordered by falling support (ties by code); baskets
    without a frequent item are dropped. Row-local: the rank table is a literal map."""
    ranked = frequent_item_list(tx, min_count)
    if not ranked:
        return tx.sparkSession.createDataFrame([], "tid bigint, items array<string>")
    rank = F.create_map(*[x for i, (item, _c) in enumerate(ranked) for x in (F.lit(item), F.lit(i))])
    kept = F.filter("items", lambda x: rank[x].isNotNull())
    ordered = F.transform(F.array_sort(F.transform(kept, lambda x: F.struct(rank[x].alias("r"), x.alias("v")))),
                          lambda s: s["v"])
    return tx.select("tid", ordered.alias("items")).where(F.size("items") > 0)


def _semi_join_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    n = keys.count()
    if n <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), on, "left_semi")
    return rows.join(keys, on, "left_semi")


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _first_level(tx: DataFrame) -> DataFrame:
    exploded = tx.select("tid", "items", F.posexplode("items").alias("pos", "item"))
    return exploded.select("tid", F.array("item").alias("prefix"),
                           F.slice("items", F.col("pos") + 2, F.greatest(F.size("items") - F.col("pos") - 1, F.lit(0)))
                           .alias("suffix"))


def _next_level(rows: DataFrame) -> DataFrame:
    ex = rows.select("tid", "prefix", "suffix", F.posexplode("suffix").alias("pos", "item"))
    return ex.select("tid", F.concat("prefix", F.array("item")).alias("prefix"),
                     F.slice("suffix", F.col("pos") + 2, F.greatest(F.size("suffix") - F.col("pos") - 1, F.lit(0)))
                     .alias("suffix"))


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def apriori(tx: DataFrame, min_count: int, max_len: int | None = None) -> DataFrame:
    """Frequent itemsets (items, freq) of up to ``max_len`` items, grown level by level."""
    rows = _first_level(prune_to_frequent(tx, [i for i, _c in frequent_item_list(tx, min_count)]))
    levels = []
    while max_len is None or len(levels) < max_len:
        counts = _checkpointed(rows.groupBy("prefix").agg(F.count("*").alias("freq")).where(F.col("freq") >= min_count))
        if counts.isEmpty():
            break
        levels.append(counts.select(F.col("prefix").alias("items"), "freq"))
        kept = _semi_join_keys(rows.where(F.size("suffix") > 0), counts.select("prefix"), "prefix")
        rows = _checkpointed(_next_level(kept))
    return _union(levels) if levels else tx.sparkSession.createDataFrame([], "items array<string>, freq bigint")


def itemset_support(tx: DataFrame, candidates: DataFrame) -> DataFrame:
    """Baskets containing each candidate itemset (items array), zero counts included.

    A basket meets a candidate on the candidate's first item and is then
    tested for the others in place, so only full matches are counted.
    """
    cand = candidates.select(F.array_sort(F.array_distinct("items")).alias("items")).distinct()
    small = F.broadcast if cand.count() <= BROADCAST_ROWS else (lambda table: table)
    first = small(cand.select("items", F.get("items", F.lit(0)).alias("item")))
    entries = tx.select(F.col("items").alias("_basket"), F.explode("items").alias("item"))
    hits = (entries.join(first, "item").where(F.size(F.array_except("items", "_basket")) == 0)
            .groupBy("items").agg(F.count("*").alias("freq")))
    return (cand.join(hits, "items", "left")
            .select("items", F.coalesce("freq", F.lit(0)).cast("long").alias("freq")))


def drop_one(itemsets: DataFrame) -> DataFrame:
    """For each itemset of size >= 2: (sub, freq of the parent, dropped item)."""
    sized = itemsets.where(F.size("items") >= 2)
    ex = sized.select("items", "freq", F.posexplode("items").alias("pos", "dropped"))
    sub = F.filter("items", lambda x, i: i != F.col("pos"))
    return ex.select(F.col("items").alias("parent"), sub.alias("sub"), F.col("freq").alias("parent_freq"),
                     "dropped")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets with no one-item-larger superset of equal freq (hence no superset at all)."""
    d = drop_one(itemsets).select(F.col("sub").alias("items"), F.col("parent_freq").alias("freq")).distinct()
    return itemsets.join(d, ["items", "freq"], "left_anti")


def minimal_generators(itemsets: DataFrame, shortest_only: bool = False) -> DataFrame:
    """Itemsets with no non-empty proper subset of equal freq, with their closure.

    A subset of equal freq exists exactly when some drop-one subset has equal
    freq. The closure adds every item whose addition keeps the freq.
    """
    d = drop_one(itemsets)
    eq_sub = (d.join(itemsets.select(F.col("items").alias("sub"), F.col("freq").alias("sub_freq")), "sub")
              .where(F.col("sub_freq") == F.col("parent_freq")))
    not_gen = eq_sub.select(F.col("parent").alias("items")).distinct()
    gens = itemsets.join(not_gen, "items", "left_anti")
    ext = eq_sub.groupBy(F.col("sub").alias("items")).agg(F.collect_set("dropped").alias("_ext"))
    out = gens.join(ext, "items", "left").select(
        "items", "freq",
        F.array_sort(F.array_union("items", F.coalesce("_ext", F.array().cast("array<string>")))).alias("closure"))
    if shortest_only:
        w = Window.partitionBy("closure")
        out = out.withColumn("_min", F.min(F.size("items")).over(w)).where(F.size("items") == F.col("_min")).drop("_min")
    return out


WORD = 62  # items per number of a bitmap


class _Bitmaps:
    """Baskets as bitmaps of their frequent items, equal baskets counted together.

    ``rows`` has idx (numbers of the items, ascending), w (the same as
    bitmap words) and n (baskets). What is common to a group of baskets is
    then a plain aggregate, ``bit_and``.
    """

    def __init__(self, tx: DataFrame, min_count: int):
        self.counts = dict(frequent_item_list(tx, min_count))
        self.items = sorted(self.counts)
        self.words = -(-len(self.items) // WORD)
        # At most (total items) / min_count rows.
        numbers = tx.sparkSession.createDataFrame(list(enumerate(self.items)), "i int, item string")
        idx = tx.select("tid", F.explode("items").alias("item")).join(F.broadcast(numbers), "item").groupBy("tid").agg(
            F.array_sort(F.collect_set("i")).alias("idx"))
        self.rows = _checkpointed(idx.groupBy("idx").agg(F.count("*").alias("n")).withColumn("w", self.bits(F.col("idx"))))

    def bits(self, idx: Column) -> Column:
        def word(k: int) -> Column:
            own = F.filter(idx, lambda i: F.floor(i / WORD) == k)
            return F.aggregate(own, F.lit(0).cast("long"), lambda s, i: s + power(i % WORD))
        return F.array(*[word(k) for k in range(self.words)])

    def common(self) -> Column:
        return F.array(*[F.bit_and(F.col("w")[k]) for k in range(self.words)])

    def names(self, bits: Column) -> Column:
        """The items of a bitmap, sorted."""
        held = F.filter(F.sequence(F.lit(0), F.lit(len(self.items) - 1)), lambda i: has_bit(bits, i))
        return F.transform(held, lambda i: F.element_at(_literal_array(self.items), i + 1))


def power(i: Column) -> Column:
    """2 to the power of ``i``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), i)


def has_bit(bits: Column, i: Column) -> Column:
    word = F.element_at(bits, (F.floor(i / WORD) + 1).cast("int"))
    return F.call_function("shiftright", word, i % WORD) % 2 == 1


def mine_closed(tx: DataFrame, min_count: int, n: int | None = None) -> DataFrame:
    """Closed frequent itemsets (items, freq), grown from closure to closure.

    A closed set is extended by an item, and whatever all baskets of the
    result share joins it at once. An extension counts only if the closure
    adds no item before the extending one, so each closed set is reached
    exactly once and itemsets that are not closed are never listed: items
    that always occur together cost as much as one. ``tx`` has tid and items;
    ``n`` is the number of its rows, if known.
    """
    maps, spark = _Bitmaps(tx, min_count), tx.sparkSession
    if not maps.items:
        return spark.createDataFrame([], "items array<string>, freq bigint")
    total = tx.count() if n is None else n
    root = [sum(1 << i % WORD for i, item in enumerate(maps.items) if i // WORD == k and maps.counts[item] == total)
            for k in range(maps.words)]
    base = F.array(*[F.lit(b).cast("long") for b in root])
    rows = maps.rows.select(base.alias("q"), F.lit(-1).alias("core"), "idx", "w", "n")
    levels = [spark.createDataFrame([(root, total)] if any(root) else [], "q array<long>, freq bigint")]
    while True:
        free = F.filter("idx", lambda i: (i > F.col("core")) & ~has_bit(F.col("q"), i))
        grown = rows.select("q", "idx", "w", "n", F.explode(free).alias("i"))
        sets = grown.groupBy("q", "i").agg(F.sum("n").alias("freq"), maps.common().alias("closure"))
        before = [F.when(F.floor(F.col("i") / WORD) > k, F.lit((1 << WORD) - 1)).when(
            F.floor(F.col("i") / WORD) == k, power(F.col("i") % WORD) - 1).otherwise(0)
            for k in range(maps.words)]
        kept = F.lit(True)
        for k, mask in enumerate(before):
            kept &= F.col("closure")[k].bitwiseXOR(F.col("q")[k]).bitwiseAND(mask.cast("long")) == 0
        sets = _checkpointed(sets.where((F.col("freq") >= min_count) & kept))
        number = sets.count()
        if not number:
            break
        levels.append(sets.select(F.col("closure").alias("q"), "freq"))
        small = F.broadcast if number <= BROADCAST_ROWS else (lambda table: table)
        rows = grown.join(small(sets.select("q", "i", "closure")), ["q", "i"]).select(
            F.col("closure").alias("q"), F.col("i").alias("core"), "idx", "w", "n")
        rows = _checkpointed(rows.where(F.element_at("idx", -1) > F.col("core")))
    return _union(levels).select(maps.names(F.col("q")).alias("items"), "freq")


def mine_generators(tx: DataFrame, min_count: int) -> DataFrame:
    """Minimal generators of the frequent itemsets (items, freq, closure), grown level by level.

    An itemset with a non-empty subset of equal count is dropped at once, and
    none of its supersets is looked at, as they have such a subset too. The
    closure is what all baskets of a generator share.
    """
    maps, spark = _Bitmaps(tx, min_count), tx.sparkSession
    if not maps.items:
        return spark.createDataFrame([], "items array<string>, freq bigint, closure array<string>")
    rows, levels = maps.rows.select(F.array().cast("array<int>").alias("g"), "idx", "w", "n"), []
    while True:
        last = F.coalesce(F.try_element_at("g", F.lit(-1)), F.lit(-1))
        grown = rows.select("g", "idx", "w", "n", F.explode(F.filter("idx", lambda i: i > last)).alias("i"))
        sets = grown.groupBy("g", "i").agg(F.sum("n").alias("freq"), maps.common().alias("closure"))
        sets = sets.where(F.col("freq") >= min_count)
        if levels:
            parts = sets.select("g", "i", "freq", F.explode(F.concat("g", F.array("i"))).alias("x")).select(
                "g", "i", "freq", F.array_remove(F.concat("g", F.array("i")), F.col("x")).alias("sub"))
            above = levels[-1].select(F.concat("g", F.array("i")).alias("sub"), F.col("freq").alias("more"))
            fits = parts.join(above, "sub").where(F.col("more") > F.col("freq")).groupBy("g", "i").count()
            sets = sets.join(fits.where(F.col("count") == F.size("g") + 1).select("g", "i"), ["g", "i"])
        sets = _checkpointed(sets)
        number = sets.count()
        if not number:
            break
        levels.append(sets)
        small = F.broadcast if number <= BROADCAST_ROWS else (lambda table: table)
        rows = _checkpointed(grown.join(small(sets.select("g", "i")), ["g", "i"]).select(
            F.concat("g", F.array("i")).alias("g"), "idx", "w", "n").where(F.element_at("idx", -1) > F.element_at("g", -1)))
    if not levels:
        return spark.createDataFrame([], "items array<string>, freq bigint, closure array<string>")
    items = F.transform(F.concat("g", F.array("i")), lambda i: F.element_at(_literal_array(maps.items), i + 1))
    return _union(levels).select(items.alias("items"), "freq", maps.names(F.col("closure")).alias("closure"))


def association_rules(itemsets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules with one consequent item: antecedent, consequent, freq, confidence, lift.

    ``itemsets`` holds all frequent itemsets of ``n`` baskets. Every rule
    splits one of them, so its counts come from the table itself; the
    confidence threshold is compared in whole numbers.
    """
    top, bottom = Decimal(str(min_confidence)).as_integer_ratio()
    whole = drop_one(itemsets).select(F.col("sub").alias("antecedent"), F.col("dropped").alias("consequent"),
                                      F.col("parent_freq").alias("freq"))
    left = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_left"))
    right = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                        F.col("freq").alias("_right"))
    kept = whole.join(left, "antecedent").where(F.col("freq") * bottom >= F.col("_left") * top)
    confidence = F.col("freq") / F.col("_left")
    return kept.join(right, "consequent").select(
        "antecedent", "consequent", "freq", confidence.alias("confidence"),
        (confidence * n / F.col("_right")).alias("lift"))


def suggest_items(tx: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` missing items for every basket: tid, rank, item, confidence.

    A rule applies to a basket that holds its antecedent but not its
    consequent. Items are ranked by the best confidence of their applying
    rules, ties by code.
    """
    small = F.broadcast if rules.count() <= BROADCAST_ROWS else (lambda table: table)
    keyed = small(rules.select("antecedent", "consequent", "confidence", F.col("antecedent")[0].alias("_item")))
    entries = tx.select("tid", "items", F.explode("items").alias("_item"))
    applies = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    found = entries.join(keyed, "_item").where(applies).groupBy("tid", F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence"))
    order = Window.partitionBy("tid").orderBy(F.desc("confidence"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "tid", "rank", "item", "confidence")


def grouped_itemsets(tx: DataFrame, group: str, support: float, least: int = 1) -> DataFrame:
    """Frequent itemsets of every group of baskets: group, items, size, freq, support.

    An itemset counts in a group from max(``least``, ceiling(``support`` * N))
    of its N baskets. All groups grow together, level by level, and counts
    are aggregated before they are shuffled, so a group that holds a large
    share of the baskets does not fill one task.
    """
    limits = _checkpointed(tx.groupBy(group).agg(F.count("*").alias("_n")).withColumn(
        "_least", F.greatest(F.lit(least), F.ceil(F.lit(Decimal(str(support))) * F.col("_n")).cast("long"))))
    small = F.broadcast if limits.count() <= BROADCAST_ROWS else (lambda table: table)

    def frequent(rows: DataFrame, key: str) -> DataFrame:
        counts = rows.groupBy(group, key).agg(F.count("*").alias("freq"))
        return _checkpointed(counts.join(small(limits), group).where(F.col("freq") >= F.col("_least")))

    singles = frequent(tx.select(group, F.explode("items").alias("item")), "item")
    known = singles.groupBy(group).agg(F.collect_set("item").alias("_known"))
    pruned = tx.join(small(known), group).select(
        F.col(group).alias("tid"), F.array_sort(F.array_intersect("items", "_known")).alias("items"))
    rows, levels = _first_level(pruned).withColumnRenamed("tid", group), []
    while True:
        level = frequent(rows, "prefix")
        levels.append(level)
        if level.isEmpty():
            break
        keys = level.select(group, "prefix")
        kept = rows.where(F.size("suffix") > 0).join(
            F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, [group, "prefix"], "left_semi")
        rows = _checkpointed(_next_level(kept.withColumnRenamed(group, "tid")).withColumnRenamed("tid", group))
    return _union(levels).select(group, F.col("prefix").alias("items"), F.size("prefix").alias("size"), "freq",
                                 (F.col("freq") / F.col("_n")).alias("support"))


def item_closure(edges: DataFrame, parent: str = "parent", child: str = "child") -> DataFrame:
    """(node, ancestor) pairs of a DAG by repeated joins until no pair is new."""
    e = edges.select(F.col(child).alias("node"), F.col(parent).alias("ancestor")).distinct()
    e = _checkpointed(e)
    closure = e
    size = closure.count()
    step = e.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("up"))
    while True:
        grown = (closure.join(step, "ancestor").select("node", F.col("up").alias("ancestor"))
                 .unionByName(closure).distinct())
        grown = _checkpointed(grown)
        new_size = grown.count()
        if new_size == size:
            return grown
        closure, size = grown, new_size


def ancestor_lookup(closure: DataFrame, size: int) -> Callable[[Column], Column]:
    """A function from an item column to the array of the item's ancestors.

    The hierarchy becomes a constant of the plan: an array of ``size`` places
    with each node at the place of its hash, so that looking an item up reads
    one place and needs neither a join nor a shuffle.
    """
    nodes = closure.groupBy("node").agg(F.collect_set("ancestor").alias("above"))
    table = [[] for _ in range(size)]
    for row in nodes.withColumn("place", F.pmod(F.xxhash64("node"), F.lit(size))).collect():
        table[row["place"]].append({"node": row["node"], "above": row["above"]})
    known = F.from_json(F.lit(json.dumps(table)), "array<array<struct<node:string,above:array<string>>>>")

    def above(item: Column) -> Column:
        place = F.get(known, F.pmod(F.xxhash64(item), F.lit(size)).cast("int"))
        return F.flatten(F.transform(F.filter(place, lambda e: e["node"] == item), lambda e: e["above"]))

    return above


def expand_taxonomy(tx: DataFrame, edges: DataFrame) -> DataFrame:
    """Each basket with its categories: every ancestor of any of its items.

    A hierarchy of up to ``LOOKUP_PAIRS`` pairs is looked up inside each row;
    a larger one is joined to the items, with the same result.
    """
    closure = item_closure(edges.dropna(subset=["parent", "child"]))
    items = F.coalesce("items", F.array().cast("array<string>"))
    pairs = closure.count()
    if pairs <= LOOKUP_PAIRS:
        above = ancestor_lookup(closure, pairs + 1)
        found = tx.select("tid", items.alias("items"),
                          F.array_sort(F.array_distinct(F.flatten(F.transform(items, above)))).alias("categories"))
    else:
        rows = tx.select("tid", items.alias("items"), F.monotonically_increasing_id().alias("_row"))
        nodes = rows.select("tid", "items", "_row", F.explode_outer("items").alias("node")).join(closure, "node", "left")
        found = nodes.groupBy("_row", "tid", "items").agg(F.array_sort(F.collect_set("ancestor")).alias("categories"))
    return found.select("tid", "categories",
                        F.array_sort(F.array_union("items", "categories")).alias("items_and_categories"))


def symbol_sets(seqs: Column) -> Column:
    """Set of symbols of a string (one character per symbol)."""
    chars = F.split(seqs, "")
    return F.array_sort(F.array_distinct(F.filter(chars, lambda c: c != "")))


def sequential_patterns(seqs: DataFrame, min_count: int, max_len: int = 10, n: int | None = None,
                        column: str = "sequence") -> DataFrame:
    """Frequent subsequences (gaps allowed, counted once per sequence).

    ``column`` holds array<array<string>> (a sequence of itemsets). Output:
    (sequence, freq). Where every itemset is a single item the patterns grow
    in place (``symbol_patterns``); others are mined by MLlib's PrefixSpan,
    which writes each sequence anew for every short pattern that it holds.
    """
    n = seqs.count() if n is None else n
    if n == 0:
        return seqs.sparkSession.createDataFrame([], "sequence array<array<string>>, freq bigint")
    rows = spread(seqs.select(column))
    if rows.where(F.exists(column, lambda e: F.size(e) != 1)).isEmpty():
        found = symbol_patterns(rows.select(F.flatten(column).alias("symbols")), min_count, max_len)
        return found.select(F.transform("symbols", lambda s: F.array(s)).alias("sequence"), "freq")
    ps = PrefixSpan(minSupport=_support_arg(min_count, n), maxPatternLength=max_len,
                    maxLocalProjDBSize=32000000, sequenceCol=column)
    return ps.findFrequentSequentialPatterns(rows).where(F.col("freq") >= min_count)


def next_places(codes: np.ndarray, ends: np.ndarray, m: int) -> np.ndarray:
    """For each place of joined sequences and each of ``m`` symbols, the place after its next occurrence.

    Every sequence is followed by one -1, at ``ends``; 0 means that the
    symbol does not occur in the rest of the sequence.
    """
    end = np.repeat(ends, np.diff(ends, prepend=-1))
    table = np.zeros((len(codes), m), np.int64)
    for c in range(m):
        after = np.where(codes == c, np.arange(1, len(codes) + 1), len(codes) + 1)
        after = np.minimum.accumulate(after[::-1])[::-1]
        table[:, c] = np.where(after <= end, after, 0)
    return table


def symbol_patterns(rows: DataFrame, min_count: int, max_len: int) -> DataFrame:
    """Frequent subsequences (symbols, freq) of the arrays in ``symbols``, grown by one symbol at a time.

    Each pass follows the frequent patterns through every sequence, from one
    first match to the next, and counts their extensions inside the task.
    Only these counts are shuffled, and no part of a sequence is copied.
    """
    spark, kept = rows.sparkSession, _checkpointed(rows)
    ship_package(spark)
    single = kept.select(F.explode(F.array_distinct("symbols")).alias("s")).groupBy("s").count()
    # at most (all symbols of all sequences) / min_count
    names = sorted(r["s"] for r in single.where(F.col("count") >= min_count).collect())
    m, steps, level, found = len(names), [], [()], []

    def count(batches):
        known, total = pa.array(names, pa.string()), np.zeros((len(level), m), np.int64)
        for batch in batches:
            lists = batch.column(0)
            codes = pc.index_in(lists.flatten(), known).fill_null(m).to_numpy(zero_copy_only=False)
            sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            codes, ends = np.insert(codes, np.cumsum(sizes), -1), np.cumsum(sizes + 1) - 1
            table, todo = next_places(codes, ends, m), [(0, 0, ends - sizes)]
            while todo:
                depth, node, places = todo.pop()
                after = table[places]
                if depth == len(steps):
                    total[node] += np.count_nonzero(after, axis=0)
                    continue
                for c in np.flatnonzero(steps[depth][node] >= 0):
                    todo.append((depth + 1, steps[depth][node, c], after[after[:, c] > 0, c]))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "freq"])

    while names and level and len(steps) < max_len:
        counts = kept.mapInArrow(count, "at long, freq long").groupBy("at").agg(F.sum("freq").alias("freq"))
        rows_found = sorted(counts.where(F.col("freq") >= min_count).collect())
        step = np.full((len(level), m), -1, np.int64)
        for i, (at, _freq) in enumerate(rows_found):
            step[at // m, at % m] = i
        level = [(*level[at // m], names[at % m]) for at, _freq in rows_found]
        found += [(list(p), freq) for p, (_at, freq) in zip(level, rows_found)]
        steps.append(step)
    return spark.createDataFrame(found, "symbols array<string>, freq bigint")


def item_matrix(tx: DataFrame, items) -> DataFrame:
    """One boolean column per given item (in sorted order): does the basket hold it?

    A basket's few items are marked in a table of its batch, so no item is
    searched for in every basket. Baskets without an item list get nulls.
    """
    ship_package(tx.sparkSession)
    names = sorted(items)
    tid = tx.schema["tid"].dataType.simpleString()
    known = pa.array(names, pa.string())

    def mark(batches):
        for batch in batches:
            baskets = batch.column("items")
            places = pc.list_parent_indices(baskets).to_numpy(zero_copy_only=False)
            codes = pc.fill_null(pc.index_in(pc.list_flatten(baskets).cast(pa.string()), known), -1).to_numpy(zero_copy_only=False)
            held = np.zeros((len(names), len(batch)), bool)
            held[codes[codes >= 0], places[codes >= 0]] = True
            none = baskets.is_null().to_numpy(zero_copy_only=False) if baskets.null_count else None
            yield pa.RecordBatch.from_arrays([batch.column("tid"), *[pa.array(h, mask=none) for h in held]], ["tid", *names])

    return tx.select("tid", "items").mapInArrow(mark, f"tid {tid}" + "".join(f", `{i.replace('`', '``')}` boolean" for i in names))


def sort_itemsets(itemsets: DataFrame, name: str = "pos") -> DataFrame:
    """Itemsets numbered by size, then by their sorted items element by element."""
    from cairn.operators.prepare import number_rows

    return number_rows(itemsets, [F.size("items"), F.col("items")], name)


def category_itemsets(tx: DataFrame, edges: DataFrame, min_support: float, only=None) -> DataFrame:
    """Frequent itemsets of hierarchy categories, optionally restricted to chosen ones.

    Baskets left with no category stay in the denominator. Returns
    (items, size, freq, support).
    """
    cats = F.col("categories")
    if only is not None:
        cats = F.array_intersect(cats, _literal_array(sorted(only)))
    c, n = expand_taxonomy(tx, edges).select("tid", cats.alias("items")), tx.count()
    return report(fp_growth(c, min_count_for(n, min_support), n), n)


def frequent_symbol_sets(seqs: DataFrame, column: str, min_count: int) -> DataFrame:
    """Sets of symbols found in at least ``min_count`` strings, ignoring order and repeats."""
    tx = seqs.select(F.lit(0).alias("tid"), symbol_sets(F.col(column)).alias("items"))
    return fp_growth(tx, min_count)
