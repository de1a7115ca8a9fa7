"""Multivariate statistics over fixed-length feature arrays.

All work proportional to the number of rows runs in Spark: means and
covariances are built-in aggregates (``avg``, ``covar_samp``, ``covar_pop``)
over the array elements, one aggregation for every group at once. Only the
d x d summaries (or a bounded landmark x landmark matrix) reach NumPy, for
determinants and eigen-decompositions, inside ``mapInPandas`` over the
already aggregated rows or on the driver for a single global summary.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.describe import _by, attach_groups
from cairn.session import ship_package


def is_complete(features: str, d: int) -> Column:
    f = F.col(features)
    return (f.isNotNull() & (F.size(f) == d)
            & F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x)))


def complete_points(df: DataFrame, features: str = "features", d: int = 5) -> DataFrame:
    return df.where(is_complete(features, d))


def moment_matrix(df: DataFrame, features: str, d: int, by=(), ddof: int = 1, where: Column | None = None,
                  extra: dict | None = None) -> DataFrame:
    """Per group: n, mean array and the covariance matrix flattened row-major (``cov``).

    ``where`` restricts the moments to some rows (the others still form
    their groups); ``extra`` adds named aggregates to the same pass.
    """
    keys = _by(by)
    f = F.col(features)
    cov = F.covar_samp if ddof == 1 else F.covar_pop
    x = [f[i] if where is None else F.when(where, f[i]) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    n = F.count("*") if where is None else F.count_if(where)
    extra = dict(extra or {})
    aggs = [n.alias("n"), *[F.avg(x[i]).alias(f"_m{i}") for i in range(d)],
            *[cov(x[i], x[j]).alias(f"_c{i}_{j}") for i, j in pairs],
            *[e.alias(name) for name, e in extra.items()]]
    g = df.groupBy(*keys).agg(*aggs)
    flat = [F.col(f"_c{min(i, j)}_{max(i, j)}") for i in range(d) for j in range(d)]
    return g.select(*keys, "n", F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("mean"),
                    F.array(*flat).alias("cov"), *extra.keys())


def mean_vector(df: DataFrame, features: str = "features", d: int = 5, by=()) -> DataFrame:
    """(by..., dim, n, mean) for dims 1..d."""
    keys = _by(by)
    f = F.col(features)
    g = df.groupBy(*keys).agg(F.count("*").alias("n"), *[F.avg(f[i]).alias(f"m{i + 1}") for i in range(d)])
    long = g.unpivot(keys + ["n"], [f"m{i + 1}" for i in range(d)], "_dim", "mean")
    return long.select(*keys, F.substring("_dim", 2, 3).cast("int").alias("dim"), "n", "mean")


def covariance(df: DataFrame, features: str = "features", d: int = 5, by=(), ddof: int = 1) -> DataFrame:
    """Covariance matrix as (by..., i, j, cov) rows, i and j from 1; NULL when n <= ddof."""
    keys = _by(by)
    m = moment_matrix(df, features, d, keys, ddof)
    ex = m.select(*keys, F.posexplode("cov").alias("_k", "cov"))
    return ex.select(*keys, (F.floor(F.col("_k") / d) + 1).cast("int").alias("i"),
                     (F.col("_k") % d + 1).cast("int").alias("j"), "cov")


def _matrix(flat, d):
    if flat is None:
        return None
    vals = [math.nan if v is None else float(v) for v in flat]
    a = np.array(vals, dtype=float).reshape(d, d)
    return None if not np.all(np.isfinite(a)) else a


def _signed(vec: np.ndarray) -> np.ndarray:
    """Unit eigenvector signed so its largest-magnitude entry is positive."""
    k = int(np.argmax(np.abs(vec)))
    return vec if vec[k] >= 0 else -vec


def eigen_rows(cov: np.ndarray):
    """Eigenpairs ranked by falling absolute eigenvalue, vectors signed."""
    w, v = np.linalg.eigh(cov)
    order = np.argsort(-np.abs(w), kind="stable")
    return [(float(w[i]), _signed(v[:, i])) for i in order]


def _key_schema(df: DataFrame, keys) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{k} {types[k]}" for k in keys)


def generalized_variance(df: DataFrame, features: str = "features", d: int = 5, by=(), ddof: int = 0) -> DataFrame:
    """Determinant of each group's covariance matrix (divisor n - ddof)."""
    keys = _by(by)
    m = moment_matrix(df, features, d, keys, ddof).select(*keys, "n", "cov")

    def run(batches):
        for pdf in batches:
            dets = []
            for flat in pdf["cov"]:
                a = _matrix(flat, d)
                dets.append(None if a is None else float(np.linalg.det(a)))
            yield pdf[keys + ["n"]].assign(gen_var=pd.Series(dets, dtype="float64"))

    ship_package(df.sparkSession)
    schema = ", ".join(filter(None, [_key_schema(m, keys), "n bigint, gen_var double"]))
    return m.mapInPandas(run, schema)


def squared_distances(df: DataFrame, features: str = "features", d: int = 5, by=()) -> DataFrame:
    """``df`` with ``d2``, each point's squared Mahalanobis distance from its group's mean.

    NULL in groups with at most ``d`` points or a singular covariance. One
    small matrix per group is inverted; points are scored where they lie
    while the groups are few enough to send to every executor.
    """
    keys = _by(by)
    m = moment_matrix(df, features, d, keys, 1)

    def run(batches):
        for pdf in batches:
            flat = []
            for n, cov in zip(pdf["n"], pdf["cov"]):
                a = _matrix(cov, d) if n > d else None
                flat.append(None if a is None else whitening(a))
            yield pdf[keys + ["mean"]].rename(columns={"mean": "_mean"}).assign(_white=flat)

    ship_package(df.sparkSession)
    schema = ", ".join(filter(None, [_key_schema(m, keys), "_mean array<double>, _white array<double>"]))
    joined = attach_groups(df, m.mapInPandas(run, schema), keys)
    off = [F.col(features)[i] - F.col("_mean")[i] for i in range(d)]
    parts = [sum((F.col("_white")[i * d + j] * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(d)]
    return joined.withColumn("d2", sum((x * x for x in parts), F.lit(0.0))).drop("_mean", "_white")


def whitening(cov: np.ndarray) -> list[float] | None:
    """Lower-triangular W, row by row, with W cov W' = 1; None if ``cov`` is singular."""
    sd = np.sqrt(np.diag(cov))
    if not (sd > 0).all():
        return None
    corr = cov / np.outer(sd, sd)
    if np.linalg.eigvalsh(corr)[0] < 1e-12:
        return None
    return (np.linalg.inv(np.linalg.cholesky(corr)) / sd).ravel().tolist()


def principal_axes(df: DataFrame, features: str = "features", d: int = 5, by=()) -> DataFrame:
    """(by..., component, dim, eigenvalue, loading) of each group's sample covariance."""
    keys = _by(by)
    m = moment_matrix(df, features, d, keys, 1).select(*keys, "cov")

    def run(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                a = _matrix(row["cov"], d)
                if a is None:
                    continue
                for c, (lam, vec) in enumerate(eigen_rows(a), start=1):
                    for dim in range(d):
                        out.append([row[k] for k in keys] + [c, dim + 1, lam, float(vec[dim])])
            yield pd.DataFrame(out, columns=keys + ["component", "dim", "eigenvalue", "loading"])

    ship_package(df.sparkSession)
    schema = ", ".join(filter(None, [_key_schema(m, keys),
                                     "component int, dim int, eigenvalue double, loading double"]))
    return m.mapInPandas(run, schema)


def global_axes(df: DataFrame, features: str, d: int):
    """(n, mean vector, eigenpairs) of the whole cloud's sample covariance (a d x d summary)."""
    row = moment_matrix(df, features, d, [], 1).first()
    if row is None or row["n"] < 2:
        return (0 if row is None else row["n"]), None, []
    return row["n"], np.array(row["mean"], dtype=float), eigen_rows(_matrix(row["cov"], d))


def projection(features: str, mean: np.ndarray, axis: np.ndarray) -> Column:
    """(x - mean) . axis as a Column expression over the array."""
    f = F.col(features)
    total = F.lit(0.0)
    for i in range(len(axis)):
        total = total + (f[i] - F.lit(float(mean[i]))) * F.lit(float(axis[i]))
    return total


def pca_scores(df: DataFrame, features: str = "features", d: int = 5, key: str = "point_id") -> DataFrame:
    """Centred scores on the leading axis of the sample covariance."""
    n, mean, pairs = global_axes(df, features, d)
    if not pairs:
        return df.select(key, F.lit(None).cast("double").alias("score")).limit(0)
    return df.select(key, projection(features, mean, pairs[0][1]).alias("score"))


def distance_pca(df: DataFrame, features: str = "features", d: int = 5, key: str = "point_id") -> DataFrame:
    """Kernel PCA on squared distances, leading eigenpair, scores lambda * v.

    Double centring turns the squared-distance matrix into -2 Xc Xc^T, so its
    extreme eigenvalue is -2 (n - 1) lambda1 of the sample covariance and its
    eigenvector is the normalised centred PCA score. That makes the job
    linear in n: one covariance aggregate, one projection and one aggregate
    to fix the sign (largest-magnitude entry of v positive).
    """
    n, mean, pairs = global_axes(df, features, d)
    if not pairs:
        return df.select(key, F.lit(None).cast("double").alias("lambda"),
                         F.lit(None).cast("double").alias("score")).limit(0)
    lam1, axis = pairs[0]
    mu = (n - 1) * lam1
    scored = df.select(key, projection(features, mean, axis).alias("_p"))
    pivot = scored.agg(F.max_by("_p", F.abs("_p")).alias("_s"))
    lam = -2.0 * mu
    j = scored.crossJoin(pivot)
    sign = F.when(F.col("_s") < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    score = F.lit(lam) * sign * F.col("_p") / F.lit(math.sqrt(mu)) if mu > 0 else F.lit(0.0)
    return j.select(key, F.lit(lam).alias("lambda"), score.alias("score"))


def landmarks(df: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` rows with the smallest key (a fixed, bounded set)."""
    return df.orderBy(key).limit(count)


def sqdist_to_landmarks(df: DataFrame, marks: DataFrame, features: str = "features", key: str = "point_id",
                        mark_key: str = "landmark_id") -> DataFrame:
    """Squared Euclidean distance of every row to every landmark.

    The landmark set is bounded (a fixed count), so it is broadcast and the
    product is computed map-side; output size is rows x landmarks.
    """
    m = marks.select(F.col(key).alias(mark_key), F.col(features).alias("_y"))
    j = df.select(key, features).crossJoin(F.broadcast(m))
    sq = F.aggregate(F.zip_with(features, "_y", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b)
    return j.select(key, mark_key, sq.alias("sqdist"))


def rbf_pca(df: DataFrame, features: str = "features", d: int = 5, key: str = "point_id", gamma: float | None = None,
            n_landmarks: int = 256) -> DataFrame:
    """Leading RBF kernel PCA component by the Nystrom method.

    Landmarks are ``n_landmarks`` rows drawn by a hash of their values, so
    ids that follow time or source do not bias them. Each row is mapped to
    phi(x) = k(x, L) U diag(lambda^-1/2) from the landmark kernel's
    eigenpairs; the feature-space covariance (landmark x landmark, summed
    from per-partition partial Gram matrices) gives the leading axis, and
    scores are the centred features projected on it. Exact when every row is
    a landmark. ``gamma`` defaults to 1 / (d * mean variance).
    """
    spark = df.sparkSession
    ship_package(spark)
    pts = df.select(key, features)
    drawn = pts.orderBy(F.xxhash64(features), key).limit(n_landmarks)
    marks = np.array([r[features] for r in drawn.collect()], dtype=float)
    if len(marks) == 0:
        return pts.select(key, F.lit(None).cast("double").alias("score")).limit(0)
    if gamma is None:
        var = pts.agg(*[F.var_pop(F.col(features)[i]) for i in range(d)]).first()
        mean_var = float(np.mean([v or 0.0 for v in var]))
        gamma = 1.0 / (d * mean_var) if mean_var > 0 else 1.0

    def kern(x, y):
        sq = np.sum(x * x, 1)[:, None] + np.sum(y * y, 1)[None, :] - 2 * x @ y.T
        return np.exp(-gamma * np.maximum(sq, 0.0))

    w, u = np.linalg.eigh(kern(marks, marks))
    keep = w > w.max() * 1e-10
    proj = u[:, keep] / np.sqrt(w[keep])
    k = proj.shape[1]

    def feats(pdf):
        x = np.stack(pdf[features].to_numpy()).astype(float)
        return kern(x, marks) @ proj

    def partial(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            phi = feats(pdf)
            g = np.concatenate([[len(pdf)], phi.sum(0), (phi.T @ phi).ravel()])
            yield pd.DataFrame({"_i": np.arange(len(g)), "_v": g})

    sums = pts.mapInPandas(partial, "_i long, _v double").groupBy("_i").agg(F.sum("_v").alias("_v"))
    tot = np.zeros(1 + k + k * k)
    for r in sums.collect():
        tot[r["_i"]] = r["_v"]
    n = tot[0]
    mean = tot[1:1 + k] / n
    cov = tot[1 + k:].reshape(k, k) / n - np.outer(mean, mean)
    lam, vec = eigen_rows(cov)[0]

    def score(batches):
        for pdf in batches:
            s = (feats(pdf) - mean) @ vec if len(pdf) else np.array([])
            yield pd.DataFrame({key: pdf[key].to_numpy(), "score": s, "lambda": lam * n})

    key_type = dict(pts.dtypes)[key]
    return pts.mapInPandas(score, f"{key} {key_type}, score double, lambda double")


def normal_models(df: DataFrame, value: Column, group: str) -> DataFrame:
    """Per non-null group: mean and sample sd of a value; groups with sd 0 or NULL left out."""
    g = (df.where(F.col(group).isNotNull()).groupBy(group)
         .agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd")))
    return g.where(F.col("sd") > 0)


def likeliest_group(df: DataFrame, value: Column, models: DataFrame, group: str, key: str) -> DataFrame:
    """For each row, the model with the highest normal density at the value; ties to the later group.

    The models are one row per group, gathered into a single array row and
    joined to every row, so the choice is one array expression per row.
    """
    arr = models.agg(F.collect_list(F.struct(F.col(group).alias("g"), "mean", "sd")).alias("_models"))
    j = df.select(key, value.alias("x")).crossJoin(F.broadcast(arr))
    logd = lambda m: -F.log(m["sd"]) - (F.col("x") - m["mean"]) * (F.col("x") - m["mean"]) / (2 * m["sd"] * m["sd"])
    best = F.array_max(F.transform("_models", lambda m: F.struct(logd(m).alias("ld"), m["g"].alias("g"))))
    return j.select(key, "x", best["g"].alias(f"best_{group}"))


def density_crossings(models: DataFrame, group: str) -> DataFrame:
    """Values where the normal densities of two groups are equal, for every pair a < b.

    Equal log densities give A x^2 + B x + C = 0 with A = 1/sa^2 - 1/sb^2,
    B = -2 (ma/sa^2 - mb/sb^2), C = ma^2/sa^2 - mb^2/sb^2 + 2 log(sa/sb).
    Equal sds leave the midpoint; identical fits give no rows.
    """
    a = models.select(F.col(group).alias(f"{group}_a"), F.col("mean").alias("ma"), F.col("sd").alias("sa"))
    b = models.select(F.col(group).alias(f"{group}_b"), F.col("mean").alias("mb"), F.col("sd").alias("sb"))
    p = a.crossJoin(b).where(F.col(f"{group}_a") < F.col(f"{group}_b"))
    A = 1 / F.col("sa") ** 2 - 1 / F.col("sb") ** 2
    B = -2 * (F.col("ma") / F.col("sa") ** 2 - F.col("mb") / F.col("sb") ** 2)
    Cc = F.col("ma") ** 2 / F.col("sa") ** 2 - F.col("mb") ** 2 / F.col("sb") ** 2 + 2 * F.log(F.col("sa") / F.col("sb"))
    p = p.withColumn("_A", A).withColumn("_B", B).withColumn("_C", Cc)
    disc = F.sqrt(F.greatest(F.col("_B") ** 2 - 4 * F.col("_A") * F.col("_C"), F.lit(0.0)))
    # numerically stable pair of roots
    qq = -0.5 * (F.col("_B") + F.when(F.col("_B") >= 0, disc).otherwise(-disc))
    r1 = qq / F.col("_A")
    r2 = F.col("_C") / qq
    roots = (F.when((F.col("sa") == F.col("sb")) & (F.col("ma") == F.col("mb")), F.array().cast("array<double>"))
             .when(F.col("sa") == F.col("sb"), F.array((F.col("ma") + F.col("mb")) / 2))
             .otherwise(F.array_sort(F.array(r1, r2))))
    ex = p.select(f"{group}_a", f"{group}_b", F.posexplode(roots).alias("_pos", "x"))
    return ex.select(f"{group}_a", f"{group}_b", (F.col("_pos") + 1).cast("int").alias("root_no"), "x")


def kernel_matrix(left: DataFrame, right: DataFrame, features: str = "features", left_key: str = "point_id",
                  right_key: str = "landmark_id", kernel: str = "sqdist", gamma: float = 1.0) -> DataFrame:
    """Kernel entries (i, j, value) between rows of ``left`` and a bounded ``right`` set.

    ``kernel`` is ``sqdist`` (squared Euclidean distance) or ``rbf``
    (exp(-gamma * squared distance)). ``right`` is broadcast, so it must be
    a bounded set such as landmarks; all pairs of a large table are never
    formed.
    """
    a = left.select(F.col(left_key).alias("i"), F.col(features).alias("_x"))
    b = right.select(F.col(right_key).alias("j"), F.col(features).alias("_y"))
    j = a.crossJoin(F.broadcast(b))
    sq = F.aggregate(F.zip_with("_x", "_y", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, t: s + t)
    value = sq if kernel == "sqdist" else F.exp(-F.lit(float(gamma)) * sq)
    return j.select("i", "j", value.alias("value"))


def center_kernel(entries: DataFrame) -> DataFrame:
    """Double-centred kernel (I - 1/n) K (I - 1/n) from (i, j, value) entries of a square matrix.

    Entry minus its row mean minus its column mean plus the grand mean: three
    aggregates joined back, no matrix product.
    """
    rows = entries.groupBy("i").agg(F.avg("value").alias("_ri"))
    cols = entries.groupBy("j").agg(F.avg("value").alias("_cj"))
    grand = entries.agg(F.avg("value").alias("_g"))
    j = entries.join(rows, "i").join(cols, "j").crossJoin(grand)
    return j.select("i", "j", (F.col("value") - F.col("_ri") - F.col("_cj") + F.col("_g")).alias("value"))
