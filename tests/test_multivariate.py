import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import multivariate as MV

X1 = [-21, -52, 26, 1, 183, 0, -201, 24]
X2 = [243, -36, 95, 158, 260, 86, -157, -38]
A = [-4.3, -6.2, -3.8, -7.9, -4.1, -6.9, -4, -4.2]
B = [2.1, -2.7, 8.7, 0.5, 9.1, 1.7, 9.4, 8.6]


def points(spark, a, b):
    return spark.createDataFrame([(i + 1, [float(x), float(y)]) for i, (x, y) in enumerate(zip(a, b))],
                                 "point_id int, features array<double>")


def test_principal_axes_and_scores(spark):
    df = points(spark, X1, X2)
    n, mean, pairs = MV.global_axes(df, "features", 2)
    assert list(mean) == pytest.approx([-5, 76.375])
    assert [p[0] for p in pairs] == pytest.approx([28785.525487, 3621.028084], abs=1e-6)
    assert list(pairs[0][1]) == pytest.approx([0.547180, 0.837015], abs=1e-6)
    scores = [r["score"] for r in MV.pca_scores(df, "features", 2).orderBy("point_id").collect()]
    want = [130.712737, -119.777016, 32.551984, 71.604426, 256.566713, 10.792169, -302.585647, -79.865366]
    assert scores == pytest.approx(want, abs=1e-6)
    cov = {(r["i"], r["j"]): r["cov"] for r in MV.covariance(df, "features", 2).collect()}
    assert cov[(1, 1)] == pytest.approx(11155.428571, abs=1e-6) and cov[(1, 2)] == cov[(2, 1)]


def test_distance_pca_matches_dense_decomposition(spark):
    df = points(spark, A, B)
    got = MV.distance_pca(df, "features", 2).orderBy("point_id").collect()
    assert got[0]["lambda"] == pytest.approx(-343.927338, abs=1e-6)
    want = [-59.264510, -193.773164, 111.305685, -124.294008, 119.394991, -87.093315, 127.674156, 106.050165]
    s = [r["score"] for r in got]
    assert s == pytest.approx(want, abs=1e-5) or s == pytest.approx([-w for w in want], abs=1e-5)
    # the largest-magnitude entry of v = score / lambda is positive
    v = np.array(s) / got[0]["lambda"]
    assert v[np.argmax(np.abs(v))] > 0


def test_sqdist_first_row(spark):
    df = points(spark, A, B)
    rows = MV.sqdist_to_landmarks(df, MV.landmarks(df, "point_id", 256), "features").where("point_id = 1")
    got = [r["sqdist"] for r in rows.orderBy("landmark_id").collect()]
    assert got == pytest.approx([0, 26.65, 43.81, 15.52, 49.04, 6.92, 53.38, 42.26], abs=1e-9)


def test_rbf_pca_exact_with_all_landmarks(spark):
    df = points(spark, A, B)
    got = np.array([r["score"] for r in MV.rbf_pca(df, "features", 2, gamma=0.05).orderBy("point_id").collect()])
    x = np.array(list(zip(A, B)))
    sq = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    k = np.exp(-0.05 * sq)
    n = len(x)
    j = np.eye(n) - 1.0 / n
    kc = j @ k @ j
    w, v = np.linalg.eigh(kc)
    lead = v[:, -1] * np.sqrt(w[-1])
    assert np.allclose(np.abs(got), np.abs(lead), atol=1e-6)


def test_generalized_variance_of_singular_cloud(spark):
    rows = [(1, [15.0, 41.0, 4.0]), (2, [2.0, 27.0, 2.0]), (3, [41.0, -47.0, 1.0])]
    df = spark.createDataFrame(rows, "point_id int, features array<double>").withColumn("g", F.lit("a"))
    r = MV.generalized_variance(df, "features", 3, ["g"], ddof=0).first()
    assert abs(r["gen_var"]) < 1e-6


def test_normal_models_choice_and_crossings(spark):
    models = spark.createDataFrame([("A", 5.0, 1.0), ("B", 4.0, 5.0)], "cls string, mean double, sd double")
    pts = spark.createDataFrame([(1, 2.0), (2, 7.0), (3, 10.0)], "point_id int, x double")
    best = MV.likeliest_group(pts, F.col("x"), models, "cls", "point_id").collect()
    assert {r["best_cls"] for r in best} == {"B"}
    roots = [r["x"] for r in MV.density_crossings(models, "cls").orderBy("root_no").collect()]
    assert roots == pytest.approx([3.198735, 6.884599], abs=1e-6)
    same = spark.createDataFrame([("A", 1.0, 2.0), ("B", 3.0, 2.0), ("C", 1.0, 2.0)], "cls string, mean double, sd double")
    r = {(x["cls_a"], x["cls_b"]): x["x"] for x in MV.density_crossings(same, "cls").collect()}
    assert r[("A", "B")] == pytest.approx(2.0) and ("A", "C") not in r


def test_center_kernel_matches_dense(spark):
    df = points(spark, A, B)
    k = MV.kernel_matrix(df, df, "features", "point_id", "point_id", kernel="rbf", gamma=0.05)
    c = {(r["i"], r["j"]): r["value"] for r in MV.center_kernel(k).collect()}
    x = np.array(list(zip(A, B)))
    dense = np.exp(-0.05 * ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    n = len(x)
    j = np.eye(n) - 1.0 / n
    want = j @ dense @ j
    for (i, jj), v in c.items():
        assert v == pytest.approx(want[i - 1, jj - 1], abs=1e-12)
