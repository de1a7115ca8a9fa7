import pytest

from cairn.operators import describe as D

X = [56, 43, 74, 64, 136, 64, -14, 74, 45, 71, 54, 19, 4, 50, 2, 69, 89, 47, 41, 54]
Y = [238, 129, 180, 205, 245, 177, 81, 128, 192, 160, 197, 181, 181, 181, 217, 136, 158, 298, 205, 146]


@pytest.fixture(scope="module")
def paired(spark):
    rows = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(zip(X, Y))]
    return spark.createDataFrame(rows, "id int, x double, y double")


def test_profile_of_x(paired):
    r = D.profile(paired, "x").first()
    assert r["n"] == 20 and r["min"] == -14 and r["max"] == 136
    assert r["q1"] == pytest.approx(42.5) and r["q3"] == pytest.approx(69.5) and r["iqr"] == pytest.approx(27)
    assert r["median"] == pytest.approx(54) and r["mean"] == pytest.approx(52.1)
    assert r["se"] == pytest.approx(7.413324, abs=1e-6) and r["sd"] == pytest.approx(33.153392, abs=1e-6)
    assert r["cv"] == pytest.approx(63.634149, abs=1e-6)
    assert r["asymmetry"] == pytest.approx(0.153860, abs=1e-6)


def test_modes_variance_exceedance(paired):
    assert sorted(r["x"] for r in D.modes(paired, "x").collect()) == [54, 64, 74]
    assert D.variance(paired, "y").first()["var_samp"] == pytest.approx(2294.618421, abs=1e-6)
    assert D.exceedance(paired, "x", 57).first()["p_above"] == pytest.approx(0.4)


def test_iqr_outliers_keep_zero_like_values(paired):
    out = D.iqr_outliers(paired, "x").collect()
    assert sorted(r["x"] for r in out) == [-14, 136]
    assert out[0]["lower"] == pytest.approx(2) and out[0]["upper"] == pytest.approx(110)


def test_profile_degenerate_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 2.0), ("c", None), ("c", float("nan"))],
                               "g string, v double")
    rows = {r["g"]: r for r in D.profile(df, "v", ["g"]).collect()}
    assert rows["a"]["n"] == 1 and rows["a"]["sd"] is None and rows["a"]["asymmetry"] is None
    assert rows["b"]["sd"] == 0 and rows["b"]["asymmetry"] is None and rows["b"]["cv"] == 0
    assert "c" not in rows


def test_box_stats_hinges(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = D.box_stats(df, "v").first()
    # n = 9: depth of hinges floor(12/2)/2 = 3, so hinges are x(3) and x(7)
    assert (r["lower_hinge"], r["median"], r["upper_hinge"]) == (3.0, 5.0, 7.0)
    assert r["whisker_low"] == 1.0 and r["whisker_high"] == 8.0 and r["n_outliers"] == 1


def test_histogram_bins_cover_all_values(spark):
    vals = [0.0, 0.5, 1.0, 2.5, 9.9, 10.0]
    df = spark.createDataFrame([("s", v) for v in vals], "g string, v double")
    rows = D.histogram(df, "v", 10, ["g"]).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["n"] for r in rows) == 6
    assert rows[-1]["n"] == 2 and rows[0]["n"] == 2 and rows[1]["n"] == 1
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in rows) == pytest.approx(1.0)
    const = spark.createDataFrame([("s", 3.0), ("s", 3.0)], "g string, v double")
    one = D.histogram(const, "v", 10, ["g"]).collect()
    assert len(one) == 1 and one[0]["density"] is None and one[0]["n"] == 2


def test_pretty_histogram_right_closed(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]
    df = spark.createDataFrame([("s", v) for v in vals], "g string, v double")
    rows = D.pretty_histogram(df, "v", 9, ["g"]).orderBy("bin").collect()
    # cell = 1 gives unit 1 and breaks 1..10; (1, 2] holds 2 and 2, and the first bin also holds 1
    assert rows[0]["lo"] == 1 and rows[0]["hi"] == 2 and rows[0]["n"] == 3
    assert sum(r["n"] for r in rows) == len(vals)


def test_normal_curve_integrates_to_about_one(spark):
    df = spark.createDataFrame([(float(v),) for v in range(-30, 31)], "v double")
    rows = D.normal_curve(df, "v", 100).orderBy("point_no").collect()
    assert len(rows) == 100 and rows[0]["x"] == -30 and rows[-1]["x"] == 30
    step = rows[1]["x"] - rows[0]["x"]
    assert sum(r["density"] for r in rows) * step == pytest.approx(0.93, abs=0.02)


def test_banded_quantiles_are_exact(spark):
    import random

    import numpy as np

    rnd = random.Random(5)
    big = [float(rnd.randint(0, 900)) for _ in range(30000)]
    rows = [("big", v) for v in big] + [("small", float(i)) for i in range(7)] + [("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    # eps = 1e-3 sends the 30,000-row group through the sketch-bracketed band
    got = {(r["g"], r["q"]): r["value"] for r in D.banded_quantiles(df, "v", probs, ["g"], eps=1e-3).collect()}
    for q in probs:
        assert got[("big", q)] == pytest.approx(float(np.quantile(big, q)))
        assert got[("small", q)] == pytest.approx(float(np.quantile(np.arange(7.0), q)))


def test_banded_quantiles_with_one_value_in_half_of_all_rows(spark):
    import numpy as np

    groups = {f"n{n}": [float(i) for i in range(n)] for n in range(1, 9)}
    groups["tied"] = [5.0] * 3000 + [i / 100 for i in range(3000)]
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.9]
    got = D.banded_quantiles(df, "v", probs, ["g"], eps=1e-3).collect()
    assert len(got) == len(probs) * len(groups)
    for r in got:
        assert r["value"] == pytest.approx(float(np.quantile(groups[r["g"]], r["q"]))), r


def test_histogram_bins_hold_their_values(spark):
    """Readings with one decimal lie on bin edges all the time."""
    rows = [(g, (g + i) / 10) for g in range(40) for i in range(0, 10 * (1 + g % 7) + 1)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = D.histogram(df, "x", 10, ["g"]).toPandas()
    for (g, part) in got.groupby("g"):
        values = [x for k, x in rows if k == g]
        for r in part.itertuples():
            assert r.n == sum(r.lo <= x and (x < r.hi or r.bin == 10) for x in values)


def test_profile_keeps_groups_without_measurements(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "g string, x double")
    got = {r["g"]: r for r in D.profile(df, "x", ["g"], outliers=True, empty_groups=True).collect()}
    assert got["a"]["n"] == 2 and got["b"]["n"] == 0 and got["b"]["mean"] is None and got["b"]["outliers"] == 0
