import itertools
import random

import pytest
from pyspark.sql import functions as F

from cairn.operators import bitmaps, border
from cairn.operators import patterns as P

BASKETS10 = "DFG AG BF CEG BDF CF CEG ABCEG ABF BEG".split()
BASKETS8 = "ABC AD AE AD ABC AE BCD ADE".split()
LATTICE = "AC BD CE ACD BCD ABCD ABDE ACDE BCDE ABCDE".split()


def tx(spark, strings, start=0):
    return spark.createDataFrame([(i + start, sorted(set(s))) for i, s in enumerate(strings)],
                                 "tid bigint, items array<string>")


def as_dict(df, key="items", val="freq"):
    return {"".join(r[key]) if isinstance(r[key], list) else r[key]: r[val] for r in df.collect()}


def brute(strings, min_count):
    items = sorted(set("".join(strings)))
    out = {}
    for k in range(1, len(items) + 1):
        for c in itertools.combinations(items, k):
            f = sum(set(c) <= set(s) for s in strings)
            if f >= min_count:
                out["".join(c)] = f
    return out


def test_fp_growth_and_apriori_on_ten_baskets(spark):
    t = tx(spark, BASKETS10)
    want = {"A": 3, "B": 5, "C": 4, "E": 4, "F": 5, "G": 6, "BF": 3, "CE": 3, "CG": 3, "EG": 4, "CEG": 3}
    assert as_dict(P.fp_growth(t, P.min_count_for(10, 0.3))) == want
    assert as_dict(P.apriori(t, P.min_count_for(10, 0.3))) == want
    assert as_dict(P.fp_growth(t, P.min_count_for(10, 0.5))) == {"B": 5, "F": 5, "G": 6}


def test_support_threshold_is_exact():
    assert P.min_count_for(100, 0.07) == 7
    assert P.min_count_for(3990, 0.01) == 40
    assert P.min_count_for(10, 0.3) == 3


def test_miners_agree_with_brute_force(spark):
    rnd = random.Random(11)
    strings = ["".join(sorted(set(rnd.choices("ABCDEFG", weights=[9, 7, 6, 5, 3, 2, 1], k=rnd.randint(0, 6)))))
               for _ in range(80)]
    t = tx(spark, strings)
    want = brute(strings, 8)
    assert as_dict(P.fp_growth(t, 8)) == want
    assert as_dict(P.apriori(t, 8)) == want
    capped = {k: v for k, v in want.items() if len(k) <= 2}
    assert as_dict(P.apriori(t, 8, max_len=2)) == capped


def test_closed_and_generators_of_eight_baskets(spark):
    fi = P.fp_growth(tx(spark, BASKETS8), 1)
    assert fi.count() == 16
    closed = as_dict(P.closed_itemsets(fi))
    assert closed == {"A": 7, "D": 4, "AD": 3, "AE": 3, "BC": 3, "ABC": 2, "ADE": 1, "BCD": 1}
    gens = {"".join(r["items"]): r["freq"] for r in P.minimal_generators(fi).collect()}
    assert gens == {"A": 7, "B": 3, "C": 3, "D": 4, "E": 3, "AB": 2, "AC": 2, "AD": 3, "BD": 1, "CD": 1, "DE": 1}
    closures = {"".join(r["items"]): "".join(r["closure"]) for r in P.minimal_generators(fi).collect()}
    assert closures["B"] == "BC" and closures["E"] == "AE" and closures["AB"] == "ABC"


def test_shortest_generators_only(spark):
    fi = P.fp_growth(tx(spark, ["ABC", "B", "C"]), 1)
    full = {"".join(r["items"]) for r in P.minimal_generators(fi).where(F.array_join("closure", "") == "ABC").collect()}
    short = {"".join(r["items"]) for r in P.minimal_generators(fi, shortest_only=True)
             .where(F.array_join("closure", "") == "ABC").collect()}
    assert full == {"A", "BC"} and short == {"A"}


def test_lattice_closed_sets_and_tidsets(spark):
    t = tx(spark, LATTICE)
    fi = P.fp_growth(t, 1)
    assert fi.count() == 31
    closed = as_dict(P.closed_itemsets(fi))
    assert len(closed) == 21 and closed["ABCDE"] == 1 and closed["BD"] == 6
    rows = bitmaps.tidsets(t, fi)
    tids = {}
    for r in rows.collect():
        tids.setdefault("".join(r["items"]), set()).add(r["tid"])
    assert tids["A"] == {0, 3, 5, 6, 7, 9} and tids["CE"] == {2, 7, 8, 9} and tids["ABCDE"] == {9}
    back = {r["tid"]: "".join(r["items"]) for r in bitmaps.baskets_from_tidsets(rows).collect()}
    assert back == dict(enumerate(LATTICE))


def test_append_never_lowers_counts(spark):
    base = tx(spark, LATTICE)
    known = border.count_with_border(base, 1)
    for extra, expect in ((["C", "E"], {"C": 9, "E": 6, "CE": 4}), (["CE"], {"C": 9, "E": 6, "CE": 5})):
        got = as_dict(border.add_baskets(known, base, tx(spark, extra, start=100), 1))
        for k, v in expect.items():
            assert got[k] == v
        before = as_dict(P.fp_growth(base, 1))
        assert all(got[k] >= v for k, v in before.items())


def test_clean_items_and_support(spark):
    raw = spark.createDataFrame([(1, [" sku-1", "SKU-1", None, "", "sku-2 "]), (2, []), (3, None)],
                                "tid bigint, items array<string>")
    b = {r["tid"]: r["items"] for r in P.baskets(raw).collect()}
    assert b == {1: ["SKU-1", "SKU-2"], 2: []}
    cand = spark.createDataFrame([(["SKU-1", "SKU-2"],), (["SKU-1", "SKU-9"],)], "items array<string>")
    s = {tuple(r["items"]): r["freq"] for r in P.itemset_support(P.baskets(raw), cand).collect()}
    assert s == {("SKU-1", "SKU-2"): 1, ("SKU-1", "SKU-9"): 0}


@pytest.mark.parametrize("pairs", [50_000, 0])
def test_taxonomy_expansion_three_levels(spark, monkeypatch, pairs):
    monkeypatch.setattr(P, "LOOKUP_PAIRS", pairs)
    edges = spark.createDataFrame([("dept", "cat"), ("cat", "shelf"), ("shelf", "X"), ("promo", "X"),
                                   ("dept", "cat")], "parent string, child string")
    t = spark.createDataFrame([(1, ["X"]), (2, ["Y"]), (3, [])], "tid bigint, items array<string>")
    out = {r["tid"]: (r["categories"], r["items_and_categories"]) for r in P.expand_taxonomy(t, edges).collect()}
    assert out[1][0] == ["cat", "dept", "promo", "shelf"]
    assert out[1][1] == ["X", "cat", "dept", "promo", "shelf"]
    assert out[2] == ([], ["Y"]) and out[3] == ([], [])
    bare = P.expand_taxonomy(t, edges.limit(0)).collect()
    assert sorted((r["tid"], r["categories"], r["items_and_categories"]) for r in bare) == [
        (1, [], ["X"]), (2, [], ["Y"]), (3, [], [])]


def test_dna_sets_and_sequences(spark):
    reads = "ACAAATGAAGTCG CCTACTGGGT TTCGTGCTATA AATGGCAGCCTGGT AAGCGTTACTTTA".split()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(reads)], "sid int, s string")
    sets = df.select(F.col("sid").alias("tid"), P.symbol_sets(F.col("s")).alias("items"))
    fi = as_dict(P.fp_growth(sets, 4))
    assert len(fi) == 15 and set(fi.values()) == {5}
    seqs = df.select(F.transform(F.split("s", ""), lambda c: F.array(c)).alias("sequence"))
    pats = P.sequential_patterns(seqs, 4, 10).select(F.array_join(F.flatten("sequence"), "").alias("p"), "freq")
    ps = [r["p"] for r in pats.collect()]
    by_len = [sum(len(p) == k for p in ps) for k in range(1, 5)]
    assert len(ps) == 57 and by_len == [4, 16, 27, 10]
    more = seqs.unionByName(spark.createDataFrame([([[c] for c in "TCGTTGT"],)], "sequence array<array<string>>"))
    ps2 = [r["p"] for r in P.sequential_patterns(more, 4, 10).select(
        F.array_join(F.flatten("sequence"), "").alias("p")).collect()]
    assert len(ps2) == 69 and sorted(p for p in ps2 if len(p) == 5) == ["TCGGT", "TCTGT"]


def test_symbol_sequences_grow_without_copies(spark, monkeypatch):
    draw = random.Random(2)
    rows = [("".join(draw.choices("ACGT", k=draw.randrange(12))),) for _ in range(80)] + [("",), ("A",)]
    letters = F.filter(F.split("s", ""), lambda c: c != "")
    seqs = spark.createDataFrame(rows, "s string").select(F.transform(letters, lambda c: F.array(c)).alias("sequence"))
    # one sequence with a set of two items: all are then mined by PrefixSpan
    mixed = seqs.unionByName(spark.createDataFrame([([["X", "Y"]],)], "sequence array<array<string>>"))

    def mined(table):
        return {("".join(x for e in r["sequence"] for x in e), r["freq"]) for r in P.sequential_patterns(table, 9, 4).collect()}

    want = mined(mixed)
    monkeypatch.setattr(P, "PrefixSpan", None)
    assert mined(seqs) == want and any(len(p) == 4 for p, _ in want)


def random_baskets(spark, seed, n=300):
    # made-up baskets with items that imply each other
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        held = {f"i{draw.randint(0, 11):02d}" for _ in range(draw.randint(0, 6))} | ({"z"} if seed % 2 else set())
        held |= {"i90", "i91"} if "i00" in held else set()
        rows.append((i, sorted(held)))
    return spark.createDataFrame(rows, "tid long, items array<string>")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_direct_growth_equals_comparing_all_itemsets(spark, seed, monkeypatch):
    monkeypatch.setattr(P, "WORD", 5)
    tx = random_baskets(spark, seed)
    every = P.fp_growth(tx, 6)
    closed, made = P.closed_itemsets(every).collect(), P.mine_closed(tx, 6).collect()
    assert len(made) == len(closed) > 20
    assert sorted((r["items"], r["freq"]) for r in made) == sorted((r["items"], r["freq"]) for r in closed)
    wanted = sorted((r["items"], r["freq"], r["closure"]) for r in P.minimal_generators(every).collect())
    assert sorted((r["items"], r["freq"], r["closure"]) for r in P.mine_generators(tx, 6).collect()) == wanted


def test_items_that_always_occur_together(spark):
    together = [f"t{k:02d}" for k in range(25)]
    tx = spark.createDataFrame([(i, together if i % 2 else [*together, "x"]) for i in range(40)] + [(99, [])], "tid long, items array<string>")
    assert sorted((len(r["items"]), r["freq"]) for r in P.mine_closed(tx, 5).collect()) == [(25, 40), (26, 20)]
    found = P.mine_generators(tx, 5).collect()
    assert len(found) == 26 and all(len(r["items"]) == 1 for r in found)


def test_growth_without_frequent_items(spark):
    tx = spark.createDataFrame([(1, ["a"]), (2, [])], "tid long, items array<string>")
    assert P.mine_closed(tx, 2).collect() == [] and P.mine_generators(tx, 2).collect() == []


def test_item_matrix_marks_items_without_a_search_per_column(spark):
    rows = [(1, ["a", "c`d"]), (2, []), (3, None), (4, ["b", "z"])]
    out = P.item_matrix(spark.createDataFrame(rows, "tid long, items array<string>"), ["c`d", "b", "a"])
    assert out.columns == ["tid", "a", "b", "c`d"]
    assert sorted(map(tuple, out.collect())) == [
        (1, True, False, True), (2, False, False, False), (3, None, None, None), (4, False, True, False)]
    assert "array_contains" not in out._jdf.queryExecution().toString()


def test_fp_growth_with_baskets_of_many_batches(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 60)  # ten baskets at a time
    rnd = random.Random(4)
    strings = ["".join(sorted(set(rnd.choices("ABCDEF", weights=[9, 7, 6, 5, 3, 2], k=rnd.randint(0, 9))))) for _ in range(700)]
    t = tx(spark, strings).repartition(3)
    assert as_dict(P.fp_growth(t, 40)) == brute(strings, 40)
