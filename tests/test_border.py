import random

import pytest
from pyspark.sql import functions as F

from cairn.operators import bitmaps, border
from cairn.operators import patterns as P


def made_up(spark, seed, count, letters="ABCDEFGH", start=0):
    # random baskets in which the first letters are common
    draw = random.Random(seed)
    rows = [(start + i, sorted({letters[min(draw.randrange(9), draw.randrange(len(letters)))] for _ in range(draw.randrange(6))}))
            for i in range(count)]
    return spark.createDataFrame(rows, "tid long, items array<string>")


def counts(df):
    rows = [(tuple(r["items"]), r["freq"]) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("late, extra", [(3, ""), (60, ""), (60, "XY")])
def test_late_baskets_equal_counting_anew(spark, late, extra):
    old, new = made_up(spark, 5, 120), made_up(spark, 6, late, extra + "HGFEDC", 60)
    known = border.count_with_border(old, 12)
    assert {k: v for k, v in counts(known).items() if v >= 12} == counts(P.fp_growth(old, 12))
    both = old.union(new)
    after = border.add_baskets(known, old, new, 12)
    assert counts(after) == counts(border.count_with_border(both, 12))
    again = border.add_baskets(after, both, new, 12)
    assert counts(again) == counts(border.count_with_border(both.union(new), 12))


def test_old_baskets_stay_unread_below_the_border(spark):
    old = made_up(spark, 5, 120)
    known = border.count_with_border(old, 12)
    unreadable = old.select("tid", F.raise_error(F.lit("read again")).cast("array<string>").alias("items"))
    new = spark.createDataFrame([(500, ["A", "B"]), (501, []), (502, ["new"])], "tid long, items array<string>")
    got, before = counts(border.add_baskets(known, unreadable, new, 12)), counts(known)
    assert got[("A", "B")] == before[("A", "B")] + 1 and got[("new",)] == 1


def test_counting_from_and_to_nothing(spark):
    none, old = made_up(spark, 1, 0), made_up(spark, 5, 60)
    empty = border.count_with_border(none, 5)
    assert counts(empty) == {}
    assert counts(border.add_baskets(empty, none, old, 5)) == counts(border.count_with_border(old, 5))
    known = border.count_with_border(old, 5)
    assert counts(border.add_baskets(known, old, none, 5)) == counts(known)


@pytest.mark.parametrize("start", [0, 1, 32_700, 1_000_300_000_000, -40])
def test_bitmaps_give_the_baskets_of_itemsets(spark, start):
    tx = made_up(spark, 3, 150, start=start)
    itemsets = P.fp_growth(tx, 4)
    found = bitmaps.intersect(bitmaps.item_bitmaps(tx), itemsets)
    assert counts(bitmaps.itemset_sizes(found)) == counts(itemsets)
    held = {r["tid"]: set(r["items"]) for r in tx.collect()}
    rows = [(tuple(r["items"]), r["tid"]) for r in bitmaps.basket_ids(found).collect()]
    wanted = [(s, t) for s in counts(itemsets) for t, items in held.items() if items >= set(s)]
    assert sorted(rows) == sorted(wanted)
