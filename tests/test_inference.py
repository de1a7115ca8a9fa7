import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cairn.operators import describe as D
from cairn.operators import inference as I


@pytest.fixture(scope="module")
def groups(spark):
    rnd = random.Random(7)
    rows = []
    for st in (1, 2):
        for g, (mu, sd, n) in enumerate([(0, 1, 12), (1, 2, 9), (3, 1.5, 15)], start=1):
            rows += [(st, g, rnd.gauss(mu + st, sd)) for _ in range(n)]
    return spark.createDataFrame(rows, "st int, g int, x double")


def test_two_group_identities(groups):
    two = groups.where(F.col("g") <= 2)
    welch = {r["st"]: r for r in I.welch_anova(two, "x", "g", ["st"]).collect()}
    pw = {r["st"]: r for r in I.pairwise_welch(two, "x", "g", ["st"], pairs=[(1, 2)]).collect()}
    gh = {r["st"]: r for r in I.games_howell(two, "x", "g", ["st"]).collect()}
    for st in (1, 2):
        assert welch[st]["f"] == pytest.approx(pw[st]["t"] ** 2, rel=1e-9)
        assert welch[st]["df2"] == pytest.approx(pw[st]["df"], rel=1e-9)
        assert welch[st]["p"] == pytest.approx(pw[st]["p"], rel=1e-6)
        assert gh[st]["p"] == pytest.approx(pw[st]["p"], rel=1e-6)
        assert gh[st]["q"] == pytest.approx(abs(pw[st]["t"]) * math.sqrt(2), rel=1e-9)


def test_levene_is_anova_of_deviations(groups):
    pdf = groups.toPandas()
    med = pdf.groupby(["st", "g"]).x.transform("median")
    d = groups.sparkSession.createDataFrame(pdf.assign(d=(pdf.x - med).abs())[["st", "g", "d"]])
    want = {r["st"]: r["f"] for r in I.anova(d, "d", "g", ["st"]).collect()}
    got = {r["st"]: r["f"] for r in I.levene(groups, "x", "g", ["st"], "median").collect()}
    assert got == pytest.approx(want)


def test_shapiro_wilk_shift_scale_invariant(spark):
    rnd = random.Random(3)
    vals = [rnd.expovariate(1.0) for _ in range(40)]
    base = [("a", v) for v in vals] + [("b", 10 + 3 * v) for v in vals] + [("c", 1.0), ("c", 2.0)]
    df = spark.createDataFrame(base, "g string, x double")
    rows = {r["g"]: r for r in I.shapiro_wilk(df, "x", ["g"]).collect()}
    assert rows["a"]["w"] == pytest.approx(rows["b"]["w"], rel=1e-10)
    assert 0 < rows["a"]["w"] <= 1 and 0 <= rows["a"]["p"] <= 1
    assert rows["a"]["p"] < 0.01  # exponential data is far from normal
    assert rows["c"]["w"] is None and rows["c"]["p"] is None


def test_shapiro_wilk_published_value(spark):
    # W and p reported by standard statistics packages for the sample 1, 2, ..., 10
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    r = I.shapiro_wilk(df, "x").first()
    assert r["w"] == pytest.approx(0.97016, abs=5e-6) and r["p"] == pytest.approx(0.8924, abs=5e-5)


def test_levene_without_spread_is_null(spark):
    """Two values per group have equal deviations, up to rounding."""
    rows = [(g, x + 0.1 * g) for g in range(4) for x in (10.1, 10.4 + 0.3 * g)]
    df = spark.createDataFrame(rows, "g int, x double")
    from cairn.operators import inference

    assert inference.levene(df, "x", "g", center="median").first()["f"] is None


def test_group_against_the_rest_equals_two_merged_groups(spark):
    values = {"a": [1.0, 2.0, 4.0], "b": [3.0, 5.0, 5.5, 7.0], "c": [2.5, 2.0, 9.0, 4.0, 6.0]}
    df = spark.createDataFrame([("s", g, v) for g, vs in values.items() for v in vs], "st string, g string, x double")
    got = {r["g2"]: r for r in I.games_howell(df, "x", "g", ["st"], rest=True).collect()}
    assert set(got) == set(values) and all(r["g1"] is None for r in got.values())
    for g, r in got.items():
        merged = df.withColumn("g", F.when(F.col("g") == g, "2 own").otherwise("1 rest"))
        want = I.games_howell(merged, "x", "g", ["st"]).first()
        for c in ("estimate", "q", "df"):
            assert r[c] == pytest.approx(want[c])
        assert r["p"] > want["p"]  # three groups are judged at once


def test_shapiro_wilk_leaves_out_groups_it_does_not_cover(spark):
    df = spark.range(5200).select(F.when(F.col("id") < 5100, "big").when(F.col("id") < 5102, "tiny").otherwise("fits")
                                  .alias("g"), F.col("id").cast("double").alias("x"))
    got = {r["g"]: (r["n"], r["w"] is None) for r in I.shapiro_wilk(df, "x", ["g"]).collect()}
    assert got == {"big": (5100, True), "tiny": (2, True), "fits": (98, False)}


def test_ranks_over_many_tasks_equal_ranks_in_one(spark):
    # one group holds most of the rows, one has a null name, many values are equal
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 < 9 THEN concat('g', id % 40) END AS g",
        "CASE WHEN id % 97 = 0 THEN NULL ELSE round(sin(id * id) * 5, 1) END AS v")
    one, many = (I.qq_points(df, "v", ["g"], ["id"], large=large).toPandas().set_index("id").sort_index() for large in (False, True))
    assert (one["i"] == many["i"]).all() and (one["n"] == many["n"]).all() and len(one) == len(many)
    for c in ("z", "line_y"):
        assert one[c].tolist() == pytest.approx(many[c].tolist(), nan_ok=True)
    boxes = [sorted(D.box_stats(df, "v", ["g"], large=large).collect(), key=str) for large in (False, True)]
    assert boxes[0] == boxes[1] and len(boxes[0]) > 5
