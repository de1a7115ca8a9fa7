"""Vertical index of baskets: for every item, bitmaps of the baskets that hold it.

Basket ids are cut into blocks of 32,768, and a block's bitmap takes 4 KB
before compression, however many of its baskets hold the item. An itemset's
baskets are the intersection of its items' bitmaps, so an index of the single
items answers for every itemset. The blocks of an item lie in many rows, so an item that
most baskets hold does not fill one task. Ids should lie close together;
number the baskets first (``prepare.number_rows``) where they do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.patterns import BROADCAST_ROWS

BLOCK = 32_768  # ids of a block, as Spark's bitmap functions cut them
WORDS = BLOCK // 32


def item_bitmaps(tx: DataFrame) -> DataFrame:
    """(item, block, baskets): the bitmap of the block's baskets that hold the item."""
    entries = tx.select("tid", F.explode("items").alias("item"))
    return entries.groupBy("item", F.bitmap_bucket_number("tid").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("tid")).alias("baskets"))


def intersect(index: DataFrame, itemsets: DataFrame) -> DataFrame:
    """(items, block, baskets) of each itemset, blocks without a common basket left out."""
    sets = itemsets.select("items", F.explode("items").alias("item"))
    sets = F.broadcast(sets) if sets.count() <= BROADCAST_ROWS else sets
    met = index.join(sets, "item").groupBy("items", "block").agg(
        F.bitmap_and_agg("baskets").alias("baskets"), F.count("*").alias("_n"))
    return met.where((F.col("_n") == F.size("items")) & (F.bitmap_count("baskets") > 0)).drop("_n")


def itemset_sizes(bitmaps: DataFrame) -> DataFrame:
    """(items, freq): the number of baskets in an itemset's bitmaps."""
    return bitmaps.groupBy("items").agg(F.sum(F.bitmap_count("baskets")).alias("freq"))


def basket_ids(bitmaps: DataFrame) -> DataFrame:
    """One row for every basket in a bitmap: the other columns and tid."""
    others = [c for c in bitmaps.columns if c not in ("block", "baskets")]
    # 32 baskets at a time; a byte's lowest bit is its first basket
    words = F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda k: F.struct(
        k.alias("k"), F.conv(F.hex(F.substring(F.col("baskets"), k * 4 + 1, F.lit(4))), 16, 10).cast("long").alias("bits")))
    held = bitmaps.select(*others, "block", F.explode(F.filter(words, lambda w: w["bits"] != 0)).alias("w"))
    places = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda p: F.getbit(
        F.col("w.bits"), (3 - F.floor(p / 8)) * 8 + p % 8) == 1)
    bit = F.col("k") * 32 + F.col("p")
    # block 1 starts at id 1; ids from 0 down are counted backwards from block 0
    tid = F.when(F.col("block") > 0, (F.col("block") - 1) * BLOCK + bit + 1).otherwise(F.col("block") * BLOCK - bit)
    return held.select(*others, "block", "w.k", F.explode(places).alias("p")).select(*others, tid.alias("tid"))


def tidsets(tx: DataFrame, itemsets: DataFrame) -> DataFrame:
    """(items, tid) for every given itemset and basket that holds it."""
    return basket_ids(intersect(item_bitmaps(tx), itemsets))


def baskets_from_tidsets(index: DataFrame) -> DataFrame:
    """Baskets (tid, items) rebuilt from the single-item rows of ``tidsets``."""
    single = index.where(F.size("items") == 1).select("tid", F.col("items")[0].alias("item"))
    return single.groupBy("tid").agg(F.array_sort(F.collect_set("item")).alias("items"))
