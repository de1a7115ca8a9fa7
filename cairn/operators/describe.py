"""Descriptive statistics over grouped measurements.

Every operator takes a DataFrame, the name of a numeric column and the
grouping columns ``by`` and returns one row per group (or per group and bin).
NULL and NaN measurements are ignored, and a statistic whose formula is
undefined for a group is NULL, so a degenerate group never fails a job.

All statistics are built-in aggregates computed in one ``groupBy`` with
partial (map-side) aggregation. Exact quantiles use Spark's ``percentile``,
which interpolates linearly between order statistics (type 7).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.prepare import number_rows
from cairn.session import checkpoint_root

SMALL_GROUPS = 10_000  # summary rows that are sent to every executor


def finite(c) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def _by(by) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def measurements(df: DataFrame, value: str, by=()) -> DataFrame:
    """Rows of (by..., x) with a finite measurement."""
    keys = _by(by)
    return (df.select(*keys, finite(F.col(value).cast("double")).alias("x"))
            .where(F.col("x").isNotNull()))


def join_groups(left: DataFrame, right: DataFrame, by, how: str = "inner") -> DataFrame:
    """Join on the grouping columns; null group keys match each other.

    The right side's keys are renamed first, so both sides may come from the
    same lineage (a table joined to its own aggregate).
    """
    keys = _by(by)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def attach_groups(rows: DataFrame, groups: DataFrame, by) -> DataFrame:
    """``rows`` with the columns of their group from ``groups``, a table of few rows per group.

    The groups are stored and counted first. Up to ``SMALL_GROUPS`` of them go
    to every executor, so the rows stay where they lie however unevenly they
    are spread over the groups; more are joined by shuffle.
    """
    checkpoint_root(rows.sparkSession)
    groups = groups.checkpoint()
    return join_groups(rows, F.broadcast(groups) if groups.count() <= SMALL_GROUPS else groups, by)


def moment_aggs(x: Column) -> list[Column]:
    return [F.count(x).alias("n"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("sd"), F.var_samp(x).alias("var")]


def profile(df: DataFrame, value: str, by=(), outliers: bool = False, empty_groups: bool = False) -> DataFrame:
    """Twelve statistics per group.

    n, min, max, q1, q3, iqr, median, mean, se = sd/sqrt(n), sd (sample),
    cv = abs(100 sd / mean) and asymmetry = (sum((x - mean)^3)/n) / sd^3. With
    ``outliers=True`` also the number of values strictly outside
    q1 - 1.5 iqr and q3 + 1.5 iqr, counted over a window of the group. With
    ``empty_groups=True`` a group without any measurement keeps its row, with
    n = 0 and null statistics.
    """
    keys = _by(by)
    m = (df.select(*keys, finite(F.col(value).cast("double")).alias("x")) if empty_groups
         else measurements(df, value, keys))
    x = F.col("x")
    aggs = [F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("sd"), F.skewness(x).alias("_skew")]
    if outliers:
        w = Window.partitionBy(*keys) if keys else Window.partitionBy()
        m = m.withColumn("_qw", F.percentile(x, [0.25, 0.75]).over(w))
        lo = F.col("_qw")[0] - 1.5 * (F.col("_qw")[1] - F.col("_qw")[0])
        hi = F.col("_qw")[1] + 1.5 * (F.col("_qw")[1] - F.col("_qw")[0])
        aggs.append(F.count_if((x < lo) | (x > hi)).alias("outliers"))
    g = m.groupBy(*keys).agg(*aggs)
    n = F.col("n").cast("double")
    sd = F.col("sd")
    out = g.select(
        *keys, "n", "min", "max",
        F.col("_q")[0].alias("q1"), F.col("_q")[2].alias("q3"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        F.col("_q")[1].alias("median"), "mean",
        F.try_divide(sd, F.sqrt(n)).alias("se"), sd.alias("sd"),
        F.abs(F.try_divide(100.0 * sd, F.col("mean"))).alias("cv"),
        F.when(sd > 0, F.col("_skew") * F.pow((n - 1.0) / n, 1.5)).alias("asymmetry"),
        *(["outliers"] if outliers else []))
    return out


def summary(df: DataFrame, value: str, by=()) -> DataFrame:
    """min, q1, median, mean, q3, max per group (type-7 quartiles)."""
    keys = _by(by)
    x = F.col("x")
    g = measurements(df, value, keys).groupBy(*keys).agg(
        F.min(x).alias("min"), F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"),
        F.avg(x).alias("mean"), F.max(x).alias("max"))
    return g.select(*keys, "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    "mean", F.col("_q")[2].alias("q3"), "max")


def modes(df: DataFrame, value: str, by=()) -> DataFrame:
    """Every most frequent value of each group, with its count n."""
    keys = _by(by)
    counts = measurements(df, value, keys).groupBy(*keys, "x").agg(F.count("*").alias("n"))
    top = counts.groupBy(*keys).agg(F.max("n").alias("_top"))
    joined = join_groups(counts, top, keys)
    return (joined.where(F.col("n") == F.col("_top"))
            .select(*keys, F.col("x").alias(value), "n"))


def variance(df: DataFrame, value: str, by=()) -> DataFrame:
    """Sample and population variance and standard deviation."""
    keys = _by(by)
    x = F.col("x")
    return measurements(df, value, keys).groupBy(*keys).agg(
        F.count(x).alias("n"), F.var_samp(x).alias("var_samp"), F.stddev_samp(x).alias("sd_samp"),
        F.var_pop(x).alias("var_pop"), F.stddev_pop(x).alias("sd_pop"))


def exceedance(df: DataFrame, value: str, threshold: float, by=()) -> DataFrame:
    """Empirical P(X > t): n, n_above (strictly greater) and p_above."""
    keys = _by(by)
    x = F.col("x")
    g = measurements(df, value, keys).groupBy(*keys).agg(
        F.count(x).alias("n"), F.count_if(x > F.lit(float(threshold))).alias("n_above"))
    return g.withColumn("p_above", F.try_divide(F.col("n_above").cast("double"), F.col("n")))


def weighted_mean(df: DataFrame, value: str, weight: str, by=()) -> DataFrame:
    """sum(w x) / sum(w) over complete (value, weight) pairs; also the pair count."""
    keys = _by(by)
    d = df.select(*keys, finite(F.col(value).cast("double")).alias("x"),
                  finite(F.col(weight).cast("double")).alias("w")).where(
        F.col("x").isNotNull() & F.col("w").isNotNull())
    return d.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.try_divide(F.sum(F.col("w") * F.col("x")), F.sum("w")).alias("weighted_mean"))


def iqr_fences(df: DataFrame, value: str, by=(), k: float = 1.5) -> DataFrame:
    keys = _by(by)
    x = F.col("x")
    q = measurements(df, value, keys).groupBy(*keys).agg(F.percentile(x, [0.25, 0.75]).alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return q.select(*keys, (F.col("_q")[0] - k * iqr).alias("lower"),
                    (F.col("_q")[1] + k * iqr).alias("upper"))


def iqr_outliers(df: DataFrame, value: str, by=(), k: float = 1.5) -> DataFrame:
    """Rows strictly outside the Tukey fences of their group, with the fences.

    The fences are one row per group and are joined back to the rows; the
    join strategy (broadcast or shuffle) is left to adaptive execution.
    """
    keys = _by(by)
    fences = iqr_fences(df, value, keys, k)
    rows = df.withColumn("_x", finite(F.col(value).cast("double"))).where(F.col("_x").isNotNull())
    joined = join_groups(rows, fences, keys)
    return (joined.where((F.col("_x") < F.col("lower")) | (F.col("_x") > F.col("upper")))
            .drop("_x"))


def rank_across_tasks(df: DataFrame, order: Sequence[str], by=()) -> DataFrame:
    """Adds each row's 1-based rank i in its group and the group size n, for groups of any size.

    One range sort over group and order numbers all rows; a group's ranks
    start at its first row. No task holds more than its range, even if one
    group has most of the rows.
    """
    keys = _by(by)
    rows = number_rows(df, [*keys, *order], "_pos")
    groups = rows.groupBy(*keys).agg((F.min("_pos") - 1).alias("_off"), F.count("*").alias("n"))
    return attach_groups(rows, groups, keys).withColumn("i", F.col("_pos") - F.col("_off")).drop("_pos", "_off")


def ranked(df: DataFrame, value: str, by=(), tie=(), large: bool = False) -> DataFrame:
    """Measurements with their 1-based rank i in ascending order and the group size n.

    Ranking sorts each group inside one task, which suits groups bounded by a
    natural size (such as the years of a station); set ``large`` where a
    group may be too large for that. Ties are broken by ``tie``.
    """
    keys = _by(by)
    d = df.withColumn("x", finite(F.col(value).cast("double"))).where(F.col("x").isNotNull())
    if large:
        return rank_across_tasks(d, ["x", *tie], keys)
    w = Window.partitionBy(*keys).orderBy(F.col("x"), *[F.col(t) for t in tie])
    wn = Window.partitionBy(*keys)
    return d.withColumn("i", F.row_number().over(w)).withColumn("n", F.count("*").over(wn))


def box_stats(df: DataFrame, value: str, by=(), k: float = 1.5, large: bool = False) -> DataFrame:
    """Box-plot numbers with Tukey hinges.

    Depths d2 = floor((n+3)/2)/2, d3 = (n+1)/2 and d4 = n+1-d2; the value at
    depth d is the mean of the order statistics at floor(d) and ceiling(d).
    Whiskers are the most extreme values inside the fences hinge -/+ k*h.
    ``large`` ranks groups of any size, see ``ranked``.
    """
    keys = _by(by)
    r = ranked(df, value, keys, large=large)
    n = F.col("n").cast("double")
    i = F.col("i").cast("double")
    d2 = F.floor((n + 3) / 2) / 2
    d3 = (n + 1) / 2
    d4 = n + 1 - d2

    def at(d):
        return F.avg(F.when((i == F.floor(d)) | (i == F.ceil(d)), F.col("x")))

    g = r.groupBy(*keys).agg(F.count("*").alias("n"), at(d2).alias("lower_hinge"),
                             at(d3).alias("median"), at(d4).alias("upper_hinge"))
    h = F.col("upper_hinge") - F.col("lower_hinge")
    g = g.withColumn("_lo", F.col("lower_hinge") - k * h).withColumn("_hi", F.col("upper_hinge") + k * h)
    rows = join_groups(r.select(*keys, "x"), g.select(*keys, "_lo", "_hi"), keys)
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    w = rows.groupBy(*keys).agg(F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
                                F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
                                F.count_if(~inside).alias("n_outliers"))
    out = join_groups(g, w, keys)
    return out.select(*keys, "n", "whisker_low", "lower_hinge", "median", "upper_hinge",
                      "whisker_high", "n_outliers")


def histogram(df: DataFrame, value: str, bins: int = 10, by=()) -> DataFrame:
    """Equal-width density histogram over each group's [min, max], empty bins included.

    Bin b covers [min + (b-1)w, min + b w), the last one also holds max.
    A group with max = min gives a single bin with NULL density.
    """
    keys = _by(by)
    m = measurements(df, value, keys)
    rng = m.groupBy(*keys).agg(F.min("x").alias("_min"), F.max("x").alias("_max"),
                               F.count("*").alias("_n"))
    width = (F.col("_max") - F.col("_min")) / bins
    rng = rng.withColumn("_w", width)
    rows = join_groups(m, rng, keys)
    guess = F.least(F.lit(bins), F.floor(F.try_divide(F.col("x") - F.col("_min"), F.col("_w"))).cast("int") + 1)
    rows = rows.withColumn("_b", F.when(F.col("_w") == 0, F.lit(1)).otherwise(guess))
    # Rounding can put a value on an edge one bin off; the edges as returned decide.
    below = (F.col("_w") > 0) & (F.col("x") < F.col("_min") + (F.col("_b") - 1) * F.col("_w"))
    above = (F.col("_w") > 0) & (F.col("_b") < bins) & (F.col("x") >= F.col("_min") + F.col("_b") * F.col("_w"))
    b = F.col("_b") - below.cast("int") + above.cast("int")
    counts = rows.withColumn("bin", b.cast("int")).groupBy(*keys, "bin").agg(F.count("*").alias("n"))
    grid = rng.select(*keys, "_min", "_w", "_n", F.explode(
        F.when(F.col("_w") == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
    ).alias("bin"))
    out = join_groups(grid, counts, keys + ["bin"], "left") if keys else grid.join(counts, "bin", "left")
    lo = F.col("_min") + (F.col("bin") - 1) * F.col("_w")
    hi = F.col("_min") + F.col("bin") * F.col("_w")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(*keys, "bin", lo.alias("lo"), hi.alias("hi"), n.alias("n"),
                      F.when(F.col("_w") > 0, n / (F.col("_n") * F.col("_w"))).alias("density"))


def pretty_unit(cell: Column, slack: float = 0.0) -> Column:
    """Round bin width near ``cell``: 1, 2, 5 or 10 times a power of ten.

    A width wins only if it is nearer by more than ``slack`` times ``cell``,
    which keeps rounding errors from deciding ties.
    """
    u = F.pow(F.lit(10.0), F.floor(F.log10(cell)))
    unit = u
    for times, ease in ((2, 1.5), (5, 2.75), (10, 1.5)):
        nearer = times * u - cell < ease * (cell - unit) - slack * cell
        unit = F.when(nearer, times * u).otherwise(unit)
    return unit


def pretty_histogram(df: DataFrame, value: str, hint: int | None = 9, by=(), slack: float = 0.0) -> DataFrame:
    """Histogram with round break points and right-closed bins (lo, hi].

    ``hint`` is the wanted number of bins; None takes it from the size of
    each group, the smallest m with 2^(m-1) >= n. For ``slack`` see
    ``pretty_unit``.
    The first bin also includes its lower break. Groups with max = min or
    fewer than two values give no rows.
    """
    keys = _by(by)
    m = measurements(df, value, keys)
    rng = m.groupBy(*keys).agg(F.min("x").alias("_min"), F.max("x").alias("_max"),
                               F.count("*").alias("_n"))
    rng = rng.where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))
    bins = F.length(F.bin(F.col("_n") - 1)) + 1 if hint is None else F.lit(hint)
    rng = rng.withColumn("_unit", pretty_unit((F.col("_max") - F.col("_min")) / bins, slack))
    rng = (rng.withColumn("_start", F.floor(F.col("_min") / F.col("_unit") + 1e-7))
              .withColumn("_end", F.ceil(F.col("_max") / F.col("_unit") - 1e-7))
              .withColumn("_nb", (F.col("_end") - F.col("_start")).cast("int")))
    rows = join_groups(m, rng, keys)
    # bin b covers (lo_b, hi_b], lo_b = (start + b - 1) * unit; a value within
    # 1e-7 units of a break counts as lying on it
    pos = F.ceil(F.col("x") / F.col("_unit") - 1e-7) - F.col("_start")
    b = F.greatest(F.lit(1), F.least(F.col("_nb"), pos)).cast("int")
    counts = rows.withColumn("bin", b).groupBy(*keys, "bin").agg(F.count("*").alias("n"))
    grid = rng.select(*keys, "_start", "_unit", "_n",
                      F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    out = join_groups(grid, counts, keys + ["bin"], "left") if keys else grid.join(counts, "bin", "left")
    lo = (F.col("_start") + F.col("bin") - 1) * F.col("_unit")
    hi = (F.col("_start") + F.col("bin")) * F.col("_unit")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(*keys, "bin", lo.alias("lo"), hi.alias("hi"), n.alias("n"),
                      (n / (F.col("_n") * (hi - lo))).alias("density"))


def normality_screen(profile_df: DataFrame, by=()) -> DataFrame:
    """Quick normality checks from a profile: gaps against what a normal implies."""
    keys = _by(by)
    sd = F.col("sd")
    return profile_df.select(
        *keys,
        F.when(sd.isNotNull(), F.col("median") - F.col("mean")).alias("median_minus_mean"),
        (F.col("mean") - 3 * sd).alias("low_3sd"), (F.col("mean") + 3 * sd).alias("high_3sd"),
        F.when(sd.isNotNull(), F.col("min")).alias("min"),
        F.when(sd.isNotNull(), F.col("max")).alias("max"),
        (F.col("iqr") - 1.33 * sd).alias("iqr_gap"))


def normal_curve(df: DataFrame, value: str, points: int = 100, by=()) -> DataFrame:
    """Normal density fitted by mean and population variance, on an even grid min..max."""
    keys = _by(by)
    x = F.col("x")
    g = measurements(df, value, keys).groupBy(*keys).agg(
        F.avg(x).alias("_mu"), F.var_pop(x).alias("_v"), F.min(x).alias("_min"), F.max(x).alias("_max"))
    g = g.where(F.col("_v") > 0)
    g = g.select(*keys, "_mu", "_v", "_min", "_max",
                 F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point_no"))
    gx = F.col("_min") + (F.col("point_no") - 1) * (F.col("_max") - F.col("_min")) / (points - 1)
    g = g.withColumn("x", gx)
    dens = F.exp(-F.pow(F.col("x") - F.col("_mu"), 2) / (2 * F.col("_v"))) / F.sqrt(
        2 * math.pi * F.col("_v"))
    return g.select(*keys, F.col("point_no").cast("int").alias("point_no"), "x", dens.alias("density"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=(),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with a rank error below n/accuracy, plus exact n.

    Uses the mergeable Greenwald-Khanna summary behind ``percentile_approx``,
    so huge groups never gather in one task.
    """
    keys = _by(by)
    x = F.col("x")
    g = measurements(df, value, keys).groupBy(*keys).agg(
        F.percentile_approx(x, list(probs), accuracy).alias("_v"), F.count(x).alias("n"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    g = g.select(*keys, "n", F.posexplode(F.arrays_zip(probs_arr.alias("q"), F.col("_v").alias("value"))))
    return g.select(*keys, F.col("col.q").alias("q"), F.col("col.value").alias("value"), "n")


def banded_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=(), eps: float = 1e-5) -> DataFrame:
    """Exact type-7 quantiles for groups too large for one task: (by..., q, value).

    A Greenwald-Khanna sketch (``percentile_approx`` with rank error below
    eps n) brackets each target rank 1 + (n - 1) q between two observed
    values. Rows below the lower bracket are only counted; the thin band
    between the brackets (about 4 eps n rows) is ranked, and the two order
    statistics around the target are interpolated; one of them may be the
    nearest value outside the band. Equal values are counted before they are
    ranked, so a value that fills half a group is one row.
    """
    keys = _by(by)
    m = measurements(df, value, keys)
    x = F.col("x")
    brackets = []
    for p in probs:
        brackets += [max(0.0, p - 2 * eps), min(1.0, p + 2 * eps)]
    acc = int(round(1 / eps))
    stats = m.groupBy(*keys).agg(F.count(x).alias("_n"), F.percentile_approx(x, brackets, acc).alias("_b"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    los = F.array(*[F.col("_b")[2 * i] for i in range(len(probs))])
    his = F.array(*[F.col("_b")[2 * i + 1] for i in range(len(probs))])
    t = stats.select(*keys, "_n", F.explode(F.arrays_zip(qs.alias("q"), los.alias("lo"), his.alias("hi"))).alias("_t"))
    t = t.select(*keys, "_n", F.col("_t.q").alias("q"), F.col("_t.lo").alias("_lo"), F.col("_t.hi").alias("_hi"))
    t = t.withColumn("_pos", 1 + (F.col("_n") - 1) * F.col("q"))
    j = attach_groups(m, t, keys)
    low, high = x < F.col("_lo"), x > F.col("_hi")
    around = j.groupBy(*keys, "q", "_pos").agg(
        F.count_if(low).alias("_off"), F.max(F.when(low, x)).alias("_before"), F.min(F.when(high, x)).alias("_after"))
    band = j.where(~low & ~high).groupBy(*keys, "q", "x").agg(F.count("*").alias("_same"))
    band = band.withColumn("_upto", F.sum("_same").over(Window.partitionBy(*keys, "q").orderBy("x")))

    def holds(rank: Column) -> Column:
        return (rank > F.col("_upto") - F.col("_same")) & (rank <= F.col("_upto"))

    r1, r2 = F.floor("_pos") - F.col("_off"), F.ceil("_pos") - F.col("_off")
    g = join_groups(around, band, keys + ["q"]).groupBy(*keys, "q", "_pos", "_off", "_before", "_after").agg(
        F.max(F.when(holds(r1), x)).alias("_v1"), F.max(F.when(holds(r2), x)).alias("_v2"))
    v1, v2 = (F.coalesce(v, F.when(r < 1, F.col("_before")).otherwise(F.col("_after"))) for v, r in (("_v1", r1), ("_v2", r2)))
    return g.select(*keys, "q", (v1 + (F.col("_pos") - F.floor("_pos")) * (v2 - v1)).alias("value"))


def large_group_profile(df: DataFrame, value: str, by=()) -> DataFrame:
    """n, min, max, q1, median, q3, mean and sd with banded exact quartiles."""
    keys = _by(by)
    x = F.col("x")
    base = measurements(df, value, keys).groupBy(*keys).agg(
        F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("sd"))
    q = banded_quantiles(df, value, [0.25, 0.5, 0.75], keys)
    wide = q.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == p, F.col("value"))).alias(n)
                                  for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    out = join_groups(base, wide, keys, "left")
    return out.select(*keys, "n", "min", "max", "q1", "median", "q3", "mean", "sd")
