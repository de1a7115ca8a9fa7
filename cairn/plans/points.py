"""Feature points: group moments, covariance, principal axes, kernels and normal models.

A point is complete when its features array holds exactly five values, none
NULL or NaN; the other points are dropped (and counted by the report).
Groups are the point class ``cls``, NULL being a group of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import describe as D
from cairn.operators import multivariate as MV
from cairn.operators.describe import attach_groups, join_groups
from cairn.session import read_table, ship_package

DIMS = 5
N_LANDMARKS = 256
CHI2_999 = 20.515  # 0.999 quantile of chi-square with 5 degrees of freedom


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "points")


def complete(spark, folder) -> DataFrame:
    return MV.complete_points(points(spark, folder), "features", DIMS)


def points_mean_vector(spark, folder):
    return MV.mean_vector(complete(spark, folder), "features", DIMS, ["cls"])


def points_covariance(spark, folder):
    return MV.covariance(complete(spark, folder), "features", DIMS, ["cls"], ddof=1)


def points_generalized_variance(spark, folder):
    return MV.generalized_variance(complete(spark, folder), "features", DIMS, ["cls"], ddof=0)


def points_principal_axes(spark, folder):
    return MV.principal_axes(complete(spark, folder), "features", DIMS, ["cls"])


def points_centered(spark, folder):
    pts = complete(spark, folder)
    means = MV.moment_matrix(pts, "features", DIMS, ["cls"], 1).select("cls", F.col("mean").alias("_mean"))
    j = attach_groups(pts, means, ["cls"])
    return j.select("point_id", "cls", F.zip_with("features", "_mean", lambda x, m: x - m).alias("centered"))


def points_outliers(spark, folder):
    """Points far from their class in all variables together (beyond 99.9% of normal points)."""
    far = MV.squared_distances(complete(spark, folder), "features", DIMS, ["cls"])
    return far.select("point_id", "cls", "d2", (F.col("d2") > CHI2_999).alias("outlier"))


def points_pca_scores(spark, folder):
    return MV.pca_scores(complete(spark, folder), "features", DIMS, "point_id")


def points_distance_pca(spark, folder):
    return MV.distance_pca(complete(spark, folder), "features", DIMS, "point_id")


def points_rbf_pca(spark, folder):
    return MV.rbf_pca(complete(spark, folder), "features", DIMS, "point_id", n_landmarks=N_LANDMARKS)


def points_sqdist_landmarks(spark, folder):
    pts = complete(spark, folder)
    return MV.sqdist_to_landmarks(pts, MV.landmarks(pts, "point_id", N_LANDMARKS), "features", "point_id")


def first_variable_models(pts: DataFrame) -> DataFrame:
    return MV.normal_models(pts, F.col("features")[0], "cls")


def points_first_variable_curves(spark, folder, points_per_curve: int = 100):
    """Fitted normal density of the first variable per class on an even grid (report side output)."""
    pts = complete(spark, folder).withColumn("x1", F.col("features")[0])
    return D.normal_curve(pts, "x1", points_per_curve, ["cls"])


def points_likeliest_class(spark, folder):
    pts = complete(spark, folder)
    return MV.likeliest_group(pts, F.col("features")[0], first_variable_models(pts), "cls", "point_id")


def points_class_crossings(spark, folder):
    return MV.density_crossings(first_variable_models(complete(spark, folder)), "cls")


def points_moments_report(spark, folder):
    """n, n_dropped, mean, population-covariance determinant and leading sample axis per class."""
    raw = points(spark, folder)
    ok = MV.is_complete("features", DIMS)
    pop = MV.moment_matrix(raw, "features", DIMS, ["cls"], 0, where=ok,
                           extra={"n_dropped": F.count_if(~ok)})
    samp = MV.moment_matrix(raw, "features", DIMS, ["cls"], 1, where=ok).select("cls", F.col("cov").alias("scov"))
    m = join_groups(pop, samp, ["cls"])

    def run(batches):
        for pdf in batches:
            gv, lam, axis = [], [], []
            for _, r in pdf.iterrows():
                big = r["n"] >= 2
                a = MV._matrix(r["cov"], DIMS) if big else None
                b = MV._matrix(r["scov"], DIMS) if big else None
                gv.append(None if a is None else float(np.linalg.det(a)))
                if b is None:
                    lam.append(None)
                    axis.append(None)
                else:
                    l1, v1 = MV.eigen_rows(b)[0]
                    lam.append(l1)
                    axis.append([float(x) for x in v1])
            means = [list(x) if n >= 2 else None for x, n in zip(pdf["mean"], pdf["n"])]
            yield pd.DataFrame({"cls": pdf["cls"], "n": pdf["n"], "n_dropped": pdf["n_dropped"], "mean": means,
                                "gen_var": pd.Series(gv, dtype="float64"),
                                "lambda1": pd.Series(lam, dtype="float64"), "axis1": axis})

    ship_package(spark)
    return m.mapInPandas(run, "cls string, n bigint, n_dropped bigint, mean array<double>, gen_var double, "
                              "lambda1 double, axis1 array<double>")


_COMPLETE = "features IS NOT NULL AND len(features) = 5 AND list_bool_and(list_transform(features, " \
            "lambda x: x IS NOT NULL AND NOT isnan(x)))"

POINTS_MEAN_VECTOR_SQL = f"""
WITH p AS (SELECT * FROM points WHERE {_COMPLETE})
{" UNION ALL ".join(f"SELECT cls, {i + 1} AS dim, count(*) AS n, avg(features[{i + 1}]) AS mean FROM p GROUP BY cls"
                    for i in range(DIMS))}
"""

POINTS_COVARIANCE_SQL = f"""
WITH p AS (SELECT * FROM points WHERE {_COMPLETE})
{" UNION ALL ".join(f"SELECT cls, {i + 1} AS i, {j + 1} AS j, covar_samp(features[{i + 1}], features[{j + 1}]) AS cov"
                    f" FROM p GROUP BY cls" for i in range(DIMS) for j in range(DIMS))}
"""

POINTS_CENTERED_SQL = f"""
WITH p AS (SELECT * FROM points WHERE {_COMPLETE}),
m AS (SELECT cls, {", ".join(f"avg(features[{i + 1}]) AS m{i + 1}" for i in range(DIMS))} FROM p GROUP BY cls)
SELECT point_id, p.cls, [{", ".join(f"features[{i + 1}] - m{i + 1}" for i in range(DIMS))}] AS centered
FROM p JOIN m ON p.cls IS NOT DISTINCT FROM m.cls
"""

POINTS_SQDIST_LANDMARKS_SQL = f"""
WITH p AS (SELECT * FROM points WHERE {_COMPLETE}),
l AS (SELECT point_id AS landmark_id, features AS y FROM p ORDER BY point_id LIMIT 256)
SELECT point_id, landmark_id, {" + ".join(f"(features[{i + 1}] - y[{i + 1}]) ** 2" for i in range(DIMS))} AS sqdist
FROM p CROSS JOIN l
"""

_MODELS = f"""
p AS (SELECT * FROM points WHERE {_COMPLETE}),
m AS (SELECT cls, avg(features[1]) AS mean, stddev_samp(features[1]) AS sd FROM p WHERE cls IS NOT NULL
      GROUP BY cls HAVING stddev_samp(features[1]) > 0)
"""

POINTS_LIKELIEST_CLASS_SQL = f"""
WITH {_MODELS},
d AS (SELECT p.point_id, p.features[1] AS x, m.cls,
             -ln(m.sd) - (p.features[1] - m.mean) ** 2 / (2 * m.sd * m.sd) AS ld FROM p CROSS JOIN m)
SELECT point_id, any_value(x) AS x, arg_max(cls, (ld, cls)) AS best_cls FROM d GROUP BY point_id
"""

POINTS_CLASS_CROSSINGS_SQL = f"""
WITH {_MODELS},
pr AS (SELECT a.cls AS cls_a, b.cls AS cls_b, a.mean AS ma, a.sd AS sa, b.mean AS mb, b.sd AS sb
       FROM m a JOIN m b ON a.cls < b.cls),
q AS (SELECT *, 1 / sa ** 2 - 1 / sb ** 2 AS qa, -2 * (ma / sa ** 2 - mb / sb ** 2) AS qb,
             ma ** 2 / sa ** 2 - mb ** 2 / sb ** 2 + 2 * ln(sa / sb) AS qc FROM pr),
r AS (SELECT cls_a, cls_b,
             CASE WHEN sa = sb AND ma = mb THEN []::DOUBLE[]
                  WHEN sa = sb THEN [(ma + mb) / 2]
                  ELSE list_sort([(-qb - sqrt(greatest(qb * qb - 4 * qa * qc, 0))) / (2 * qa),
                                  (-qb + sqrt(greatest(qb * qb - 4 * qa * qc, 0))) / (2 * qa)]) END AS roots
      FROM q)
SELECT cls_a, cls_b, root_no::INT AS root_no, x FROM (
  SELECT cls_a, cls_b, unnest(roots) AS x, unnest(range(1, len(roots) + 1)) AS root_no FROM r)
"""
