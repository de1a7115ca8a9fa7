import itertools
import random
from math import ceil

import pytest

from cairn.operators import patterns as P


def random_baskets(n, seed=3):
    rng = random.Random(seed)
    return [sorted(c for c in "ABCDEF" if rng.random() < 0.2 + 0.1 * "ABCDEF".index(c)) for _ in range(n)]


def frequent(baskets, least):
    out = {}
    for k in range(1, 7):
        for c in itertools.combinations("ABCDEF", k):
            f = sum(set(c) <= set(b) for b in baskets)
            if f >= least:
                out[c] = f
    return out


@pytest.fixture(scope="module")
def mined(spark):
    rows = random_baskets(60) + [[]]
    tx = spark.createDataFrame(list(enumerate(rows)), "tid bigint, items array<string>")
    sets = frequent(rows, 5)
    want = {}
    for whole, f in sets.items():
        for y in whole:
            x = tuple(i for i in whole if i != y)
            if x and f * 10 >= sets[x] * 4:
                want[x, y] = (f, f / sets[x], f / sets[x] * len(rows) / sets[(y,)])
    rules = P.association_rules(P.fp_growth(tx, 5), len(rows), 0.4)
    return rows, tx, want, rules


def test_rules_match_all_splits_of_all_itemsets(mined):
    _rows, _tx, want, rules = mined
    got = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in rules.collect()}
    assert got.keys() == want.keys() and len(got) > 20
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_suggestions_match_a_scan_of_all_rules(mined):
    rows, tx, want, rules = mined
    expected = set()
    for tid, basket in enumerate(rows):
        best = {}
        for (x, y), (_f, confidence, _lift) in want.items():
            if set(x) <= set(basket) and y not in basket:
                best[y] = max(best.get(y, 0), confidence)
        ranked = sorted(best, key=lambda y: (-best[y], y))[:3]
        expected |= {(tid, k, y, round(best[y], 9)) for k, y in enumerate(ranked, 1)}
    got = {(r["tid"], r["rank"], r["item"], round(r["confidence"], 9)) for r in P.suggest_items(tx, rules).collect()}
    assert got == expected and got


def test_each_group_is_mined_at_its_own_threshold(spark):
    groups = {1: random_baskets(90, 1), 2: random_baskets(20, 2) + [[]], 3: [["A"]]}
    tx = spark.createDataFrame([(g, b) for g, rows in groups.items() for b in rows], "store int, items array<string>")
    want = {(g, items): (len(items), f, f / len(rows)) for g, rows in groups.items()
            for items, f in frequent(rows, max(4, ceil(0.1 * len(rows)))).items()}
    got = {(r["store"], tuple(r["items"])): tuple(r)[2:] for r in P.grouped_itemsets(tx, "store", 0.1, 4).collect()}
    assert got == want


def test_an_empty_table_has_no_group_itemsets(spark):
    tx = spark.createDataFrame([], "store int, items array<string>")
    assert P.grouped_itemsets(tx, "store", 0.1).collect() == []
