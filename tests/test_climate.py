import os

import numpy as np
import pandas as pd
import pytest

from cairn.operators import describe as D
from cairn.operators import inference as I
from cairn.operators import multivariate as MV
from cairn.plans import climate, pages


def test_country_slopes_match_a_dense_least_squares_fit(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    means = climate.annual_means(spark, folder).toPandas()
    places = spark.read.parquet(f"{folder}/stations.parquet").select("station_id", "country").dropna().toPandas()
    means = means[means.groupby("station_id")["year"].transform("size") >= 2].merge(places)
    report = climate.country_warming_report(spark, folder).toPandas().set_index("country")
    assert set(report.index) == set(means["country"]) and len(report) > 1
    for country, part in means.groupby("country"):
        dummies = pd.get_dummies(part["station_id"]).to_numpy(float)
        design = np.column_stack([part["year"] - 2000.0, dummies])
        beta, *_ = np.linalg.lstsq(design, part["year_avg"].to_numpy(), rcond=None)
        assert report.loc[country, "slope"] == pytest.approx(beta[0], abs=1e-9)
        assert report.loc[country, "n_stations"] == dummies.shape[1]
    assert report.sort_values("rank")["slope"].is_monotonic_decreasing


def test_all_pairs_are_corrected_for_their_number(spark):
    rows = [("a", g, float(v)) for g, values in enumerate([(1, 2, 4), (2, 5, 9), (3, 3, 4)]) for v in values]
    rows += [("b", 0, 1.0), ("b", 0, 2.0), ("b", 1, 5.0), ("b", 1, 7.0)]
    df = spark.createDataFrame(rows, "s string, g int, x double")
    free = {(r["s"], r["m1"], r["m2"]): r for r in I.pairwise_welch(df, "x", "g", ["s"], alpha=0.1).collect()}
    assert {k: r["pairs"] for k, r in free.items()} == {("a", 0, 1): 3, ("a", 0, 2): 3, ("a", 1, 2): 3, ("b", 0, 1): 1}
    for r in I.pairwise_welch(df, "x", "g", ["s"], pairs=[(0, 1), (0, 2), (1, 2)], alpha=0.1).where("s = 'a'").collect():
        assert free["a", r["m1"], r["m2"]]["ci_low"] == pytest.approx(r["ci_low"])


def test_variance_tests_agree_with_table_values(spark):
    m = spark.createDataFrame([(11, 1.8307), (11, 0.0)], "n bigint, var double")
    rows = {(r["var"], r["alternative"]): r for r in I.variance_from_moments(m, m["var"] * 0 + 1.0).collect()}
    assert rows[1.8307, "greater"]["p"] == pytest.approx(0.05, abs=1e-5)  # chi-square 18.307, 10 degrees of freedom
    assert rows[1.8307, "less"]["p"] == pytest.approx(0.95, abs=1e-5)
    both = rows[1.8307, "two.sided"]
    assert both["p"] == pytest.approx(0.1, abs=1e-5)
    assert both["ci_low"] == pytest.approx(1.0, abs=1e-4) and both["ci_high"] == pytest.approx(18.307 / 3.9403, abs=1e-3)
    assert rows[1.8307, "greater"]["ci_high"] is None and rows[1.8307, "less"]["ci_low"] == 0


def test_squared_distances_match_numpy_and_skip_singular_groups(spark):
    x = np.random.default_rng(5).normal(size=(40, 3)) @ np.array([[1, 0.5, 0], [0, 2, 1], [0, 0, 1e4]])
    flat = [[float(i), 2.0 * i, 1.0] for i in range(6)]
    rows = [(i, None, v.tolist()) for i, v in enumerate(x)] + [(100 + i, "flat", v) for i, v in enumerate(flat)]
    df = spark.createDataFrame(rows + [(200, "few", [1.0, 2.0, 3.0])], "id int, g string, features array<double>")
    got = {r["id"]: r["d2"] for r in MV.squared_distances(df, "features", 3, ["g"]).collect()}
    off = x - x.mean(axis=0)
    want = np.einsum("ij,jk,ik->i", off, np.linalg.inv(np.cov(x.T)), off)
    assert [got[i] for i in range(40)] == pytest.approx(want.tolist())
    assert sum(want) == pytest.approx(3 * 39)
    assert all(got[i] is None for i in got if i >= 100)


def test_residual_histogram_counts_every_residual_and_follows_group_size(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    residuals = pages.page_residual_qq(spark, folder).toPandas()
    sums = residuals.groupby(["model", "station_id", "col_no"])["residual"].sum()
    assert sums.abs().max() < 1e-6
    bars = pages.page_residual_histogram(spark, folder).toPandas()
    sizes = residuals.groupby(["model", "grp"])["residual"].agg(["size", "nunique"])
    sizes = sizes.loc[sizes["nunique"] > 1, "size"]
    assert bars.groupby(["model", "grp"])["n"].sum().to_dict() == sizes.to_dict()
    assert ((bars["hi"] - bars["lo"]) * bars["density"]).groupby([bars["model"], bars["grp"]]).sum().to_numpy() \
        == pytest.approx(1)


def test_bin_count_grows_with_the_logarithm_of_the_group(spark):
    df = spark.createDataFrame([(n, float(v)) for n in (2, 16, 17, 1000) for v in np.linspace(0, 100, n)], "g int, x double")
    bins = D.pretty_histogram(df, "x", None, ["g"]).groupBy("g").count().toPandas().set_index("g")["count"]
    assert bins.to_dict() == {2: 2, 16: 5, 17: 5, 1000: 10}
