"""Itemset counts that are kept up to date as baskets arrive.

``count_with_border`` returns the frequent itemsets together with their
border: the smallest itemsets that are not frequent (all their subsets are).
An itemset can only become frequent if one on the border does, so
``add_baskets`` counts new baskets alone and reads the old ones again only
when the border is crossed, and then mines only the baskets that hold an
itemset which crossed it. The threshold is an absolute count and stays the
same. The table (items, freq) can be written to a file between two updates.

Its size does not depend on the number of baskets: at most (items in all
baskets) / ``min_count`` items are frequent, and the border holds their
pairs, the larger sets grown from frequent ones, and all rare single items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.patterns import BROADCAST_ROWS, fp_growth, item_counts
from cairn.session import checkpoint_root


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _holders(tx: DataFrame, sets: DataFrame) -> DataFrame:
    """(row, items, set) for every basket and each of ``sets`` that it holds.

    A basket meets a set of two or more items on the first two, which leaves
    few sets to test for the rest.
    """
    keyed = _small(sets.select(F.col("items").alias("set"), F.col("items")[0].alias("a"),
                               F.get("items", F.lit(1)).alias("b")))
    known = _small(sets.select(F.explode("items").alias("item")).distinct())
    rows = tx.select("items", F.monotonically_increasing_id().alias("row"))
    first = rows.select("row", "items", F.posexplode("items").alias("at", "a"))
    first = first.join(known.withColumnRenamed("item", "a"), "a", "left_semi")
    rest: Column = F.slice("items", F.col("at") + 2, F.size("items"))
    # the null stands for the missing second item of a single one
    pairs = first.select("row", "items", "a", F.explode(F.concat(F.array(F.lit(None).cast("string")), rest)).alias("b"))
    holds = F.size(F.array_except("set", "items")) == 0
    return pairs.join(keyed, pairs["a"].eqNullSafe(keyed["a"]) & pairs["b"].eqNullSafe(keyed["b"])).where(holds).select(
        "row", "items", "set")


def count_sets(tx: DataFrame, sets: DataFrame) -> DataFrame:
    """(items, freq): baskets that hold each of ``sets`` (sorted arrays), if any does."""
    return _holders(tx, sets).groupBy(F.col("set").alias("items")).agg(F.count("*").alias("freq"))


def _candidates(frequent: DataFrame) -> DataFrame:
    """Itemsets of two or more items of which every subset is in ``frequent``.

    Two itemsets that differ in their last item make one candidate; those
    that share all others are few, as their number depends on the threshold
    and not on the baskets.
    """
    split = frequent.select(F.slice("items", 1, F.size("items") - 1).alias("start"), F.element_at("items", -1).alias("a"))
    ends = split.groupBy("start").agg(F.array_sort(F.collect_set("a")).alias("ends"))
    later = split.join(ends, "start").select(
        "start", "a", F.explode(F.filter("ends", lambda e: e > F.col("a"))).alias("b"))
    made = later.select(F.concat("start", F.array("a", "b")).alias("items"))
    parts = made.select("items", F.explode("items").alias("x")).select(
        "items", F.array_remove("items", F.col("x")).alias("part"))
    whole = parts.join(frequent.select(F.col("items").alias("part")), "part").groupBy("items").count()
    return whole.where(F.col("count") == F.size("items")).select("items")


def _border(tx: DataFrame, frequent: DataFrame, known: DataFrame) -> DataFrame:
    """Counts in ``tx`` of the border's larger itemsets that are not in ``known``; zero counts included."""
    new = _stored(_candidates(frequent).join(known, "items", "left_anti"))
    return new.join(count_sets(tx, new), "items", "left").select("items", F.coalesce("freq", F.lit(0)).alias("freq"))


def count_with_border(tx: DataFrame, min_count: int) -> DataFrame:
    """(items, freq) of the itemsets in at least ``min_count`` baskets, and of their border."""
    frequent = fp_growth(tx, min_count)
    rare = item_counts(tx).where(F.col("n_baskets") < min_count).select(F.array("item"), "n_baskets")
    return _stored(frequent.union(rare).union(_border(tx, frequent, frequent)))


def add_baskets(known: DataFrame, old: DataFrame, new: DataFrame, min_count: int) -> DataFrame:
    """The table of ``count_with_border`` for ``old`` and ``new`` baskets together.

    ``known`` is the table for ``old`` at the same ``min_count``. A basket
    that is in both counts twice. Equals counting everything anew.
    """
    larger = count_sets(new, known.where(F.size("items") > 1))
    arrived = item_counts(new).select(F.array("item").alias("items"), F.col("n_baskets").alias("freq")).union(larger)
    zero = F.lit(0)
    total = _stored(known.withColumnRenamed("freq", "_old").join(
        arrived.withColumnRenamed("freq", "_new"), "items", "full_outer").select(
        "items", (F.coalesce("_old", zero) + F.coalesce("_new", zero)).alias("freq"),
        (F.coalesce("_old", zero) < min_count).alias("_rare")))
    crossed = total.where(F.col("_rare") & (F.col("freq") >= min_count)).select("items")
    total = total.select("items", "freq")
    if crossed.isEmpty():
        return total
    both = old.select("items").union(new.select("items"))
    touched = _stored(_holders(both, crossed).groupBy("row").agg(F.first("items").alias("items")).select("items"))
    mined = fp_growth(touched, min_count)
    grown = _holders(mined, crossed).select("items").distinct().join(mined, "items")
    total = _stored(total.union(grown.join(total, "items", "left_anti")))
    return total.union(_border(touched, total.where(F.col("freq") >= min_count), total.select("items")))
