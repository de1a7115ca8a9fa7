"""Intervals, hypothesis tests and normality checks.

Each test is a distributed aggregate to per-group moments ``(n, mean, s^2)``
followed by arithmetic on those small rows; tail probabilities come from
``cairn.functions.dist``. Alternatives are ``two.sided``, ``greater`` or
``less``. Undefined statistics (zero variance, too few values) are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import dist
from cairn.functions import special as S
from cairn.operators.describe import _by, attach_groups, finite, join_groups, measurements, rank_across_tasks
from cairn.session import spread


def moments(df: DataFrame, value: str, by=()) -> DataFrame:
    """n, mean, sample sd and variance of finite values per group."""
    keys = _by(by)
    x = F.col("x")
    return measurements(df, value, keys).groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"),
        F.var_samp(x).alias("var"))


def mean_ci(df: DataFrame, value: str, by=(), level: float = 0.9) -> DataFrame:
    """mean -/+ t(1 - alpha/2, n-1) sd / sqrt(n) for groups with n >= 2."""
    keys = _by(by)
    m = moments(df, value, keys).where(F.col("n") >= 2)
    half = dist.t_ppf(F.lit(1 - (1 - level) / 2), F.col("n") - 1) * F.col("sd") / F.sqrt(F.col("n"))
    return m.select(*keys, "n", "mean", "sd", (F.col("mean") - half).alias("ci_low"),
                    (F.col("mean") + half).alias("ci_high"))


def z_test(df: DataFrame, value: str, mus: Sequence[float], by=()) -> DataFrame:
    """z = (mean - mu) / (sd / sqrt(n)) with the sample sd; one-tail p beyond abs(z)."""
    keys = _by(by)
    m = moments(df, value, keys).where(F.col("n") >= 2)
    m = m.withColumn("mu", F.explode(F.array(*[F.lit(float(u)) for u in mus])))
    z = F.when(F.col("sd") > 0, (F.col("mean") - F.col("mu")) / (F.col("sd") / F.sqrt(F.col("n"))))
    m = m.withColumn("z", z)
    return m.select(*keys, "mu", "z", dist.norm_sf(F.abs(F.col("z"))).alias("p_one_tail"))


def t_from_moments(m: DataFrame, mu: Column, alternative, level: float) -> DataFrame:
    """Add t, df, p and the matching interval to rows holding n, mean and sd."""
    se = F.col("sd") / F.sqrt(F.col("n"))
    alt = alternative if isinstance(alternative, Column) else F.lit(alternative)
    m = (m.withColumn("mu", mu.cast("double"))
          .withColumn("alternative", alt)
          .withColumn("df", (F.col("n") - 1).cast("double"))
          .withColumn("t", F.when(F.col("sd") > 0, (F.col("mean") - F.col("mu")) / se)))
    upper = dist.t_sf(F.col("t"), F.col("df"))
    p = (F.when(F.col("alternative") == "greater", upper)
          .when(F.col("alternative") == "less", F.lit(1.0) - upper)
          .otherwise(dist.t_two_sided(F.col("t"), F.col("df"))))
    q_two = dist.t_ppf(F.lit(1 - (1 - level) / 2), F.col("df"))
    q_one = dist.t_ppf(F.lit(level), F.col("df"))
    valid = F.col("t").isNotNull()
    low = (F.when(~valid, None)
           .when(F.col("alternative") == "greater", F.col("mean") - q_one * se)
           .when(F.col("alternative") == "less", F.lit(None))
           .otherwise(F.col("mean") - q_two * se))
    high = (F.when(~valid, None)
            .when(F.col("alternative") == "greater", F.lit(None))
            .when(F.col("alternative") == "less", F.col("mean") + q_one * se)
            .otherwise(F.col("mean") + q_two * se))
    return (m.withColumn("p", F.when(valid, p)).withColumn("ci_low", low.cast("double"))
             .withColumn("ci_high", high.cast("double")))


def t_test(df: DataFrame, value: str, mus: Sequence[float], by=(), alternative: str = "two.sided",
           level: float = 0.9) -> DataFrame:
    """One-sample t tests against each mu, groups with n >= 2."""
    keys = _by(by)
    m = moments(df, value, keys).where(F.col("n") >= 2)
    m = m.withColumn("_mu", F.explode(F.array(*[F.lit(float(u)) for u in mus])))
    out = t_from_moments(m, F.col("_mu"), alternative, level)
    return out.select(*keys, "mu", "t", "df", "p", "ci_low", "ci_high")


def variance_test(df: DataFrame, value: str, sigma2s: Sequence[float], by=(),
                  level: float = 0.9, alpha: float = 0.1) -> DataFrame:
    """chi2 = (n-1) s^2 / sigma0^2 with upper-tail p (alternative 'greater').

    ci_low is the lower end of the one-sided interval for the variance,
    (n-1) s^2 / chi2_level(n-1); margin is p - alpha.
    """
    keys = _by(by)
    m = moments(df, value, keys).where(F.col("n") >= 2)
    m = m.withColumn("sigma2", F.explode(F.array(*[F.lit(float(s)) for s in sigma2s])))
    df_ = (F.col("n") - 1).cast("double")
    m = (m.withColumn("df", df_)
          .withColumn("chi2", df_ * F.col("var") / F.col("sigma2")))
    m = m.withColumn("p", dist.chi2_sf(F.col("chi2"), F.col("df")))
    m = m.withColumn("ci_low", F.col("df") * F.col("var") / dist.chi2_ppf(F.lit(level), F.col("df")))
    return m.select(*keys, "sigma2", "chi2", "df", "p", "ci_low", (F.col("p") - alpha).alias("margin"))


def variance_from_moments(m: DataFrame, sigma2: Column, level: float = 0.9) -> DataFrame:
    """Chi-square tests of a variance in all three directions, from rows holding n and var.

    Adds one row per ``alternative`` ('less', 'greater', 'two.sided') with
    sigma2, chi2, p and the matching interval of the variance. Where sigma2
    is zero, chi2 and p are NULL.
    """
    m = m.withColumn("sigma2", sigma2).withColumn(
        "alternative", F.explode(F.array(*[F.lit(a) for a in ("less", "greater", "two.sided")])))
    df, less, greater = F.col("n") - 1, F.col("alternative") == "less", F.col("alternative") == "greater"
    m = m.withColumn("chi2", F.when(F.col("sigma2") > 0, df * F.col("var") / F.col("sigma2")))
    m = m.withColumn("_upper", F.when(F.col("chi2").isNotNull(), dist.chi2_sf(F.col("chi2"), df)))
    side = (1 - level) / 2
    at_low = F.when(greater, F.lit(level)).otherwise(F.lit(1 - side))
    at_high = F.when(less, F.lit(1 - level)).otherwise(F.lit(side))
    upper = F.col("_upper")
    return m.withColumns({
        "p": F.when(less, 1 - upper).when(greater, upper).otherwise(2 * F.least(upper, 1 - upper)),
        "ci_low": F.when(less, F.lit(0.0)).otherwise(df * F.col("var") / dist.chi2_ppf(at_low, df)),
        "ci_high": F.when(~greater, df * F.col("var") / dist.chi2_ppf(at_high, df))}).drop("_upper")


def group_moments(df: DataFrame, value: str, group: str, by=()) -> DataFrame:
    keys = _by(by)
    return moments(df, value, keys + [group])


def welch_pairs(gm: DataFrame, group: str, by=(), pairs=None) -> DataFrame:
    """Pair rows (g1, g2) of group moments within each ``by`` group.

    Without explicit pairs every g1 < g2 is formed. The join is on the ``by``
    keys, so its size is the number of group pairs, never the data.
    """
    keys = _by(by)
    a = gm.select(*keys, F.col(group).alias("g1"), F.col("n").alias("n1"), F.col("mean").alias("mean1"),
                  F.col("var").alias("var1"))
    b = gm.select(*keys, F.col(group).alias("g2"), F.col("n").alias("n2"), F.col("mean").alias("mean2"),
                  F.col("var").alias("var2"))
    joined = join_groups(a, b, keys)
    if pairs is None:
        joined = joined.where(F.col("g1") < F.col("g2"))
    else:
        cond = F.lit(False)
        for p1, p2 in pairs:
            cond = cond | ((F.col("g1") == F.lit(p1)) & (F.col("g2") == F.lit(p2)))
        joined = joined.where(cond)
    return welch_spread(joined)


def welch_rest(gm: DataFrame, group: str, by=()) -> DataFrame:
    """Each group (g2) paired with all others of its ``by`` group taken together (g1, NULL).

    The moments of the others follow from the totals less the group's own, so
    there is one row per group, not one per pair.
    """
    w = Window.partitionBy(*_by(by))
    n, mean, var = F.col("n"), F.col("mean"), F.col("var")
    t = gm.withColumns({"_all": F.sum(n).over(w), "_grand": F.sum(n * mean).over(w) / F.sum(n).over(w)})
    off = mean - F.col("_grand")
    squares = (n - 1) * var + n * off * off
    t = t.withColumns({"_squares": F.sum(squares).over(w) - squares, "n1": F.col("_all") - n}).where("n1 >= 2")
    t = t.withColumn("_off", -n * off / F.col("n1"))
    rest = F.greatest(F.col("_squares") - F.col("n1") * F.col("_off") * F.col("_off"), F.lit(0.0)) / (F.col("n1") - 1)
    return welch_spread(t.select(
        *_by(by), F.lit(None).cast(gm.schema[group].dataType).alias("g1"), F.col(group).alias("g2"),
        "n1", (F.col("_grand") + F.col("_off")).alias("mean1"), rest.alias("var1"),
        n.alias("n2"), mean.alias("mean2"), var.alias("var2")))


def welch_spread(joined: DataFrame) -> DataFrame:
    """Squared standard error (_vs) and Welch degrees of freedom (df) of rows with two groups' moments."""
    v1 = F.try_divide(F.col("var1"), F.col("n1"))
    v2 = F.try_divide(F.col("var2"), F.col("n2"))
    joined = joined.withColumn("_v1", v1).withColumn("_v2", v2)
    vs = F.col("_v1") + F.col("_v2")
    wdf = F.when(vs > 0, F.try_divide(vs * vs, F.try_divide(F.col("_v1") * F.col("_v1"), F.col("n1") - 1)
                                      + F.try_divide(F.col("_v2") * F.col("_v2"), F.col("n2") - 1)))
    return joined.withColumn("_vs", vs).withColumn("df", wdf)


def pairwise_welch(df: DataFrame, value: str, group: str, by=(), pairs=None, alpha: float = 0.1,
                   level: float | None = None) -> DataFrame:
    """Welch two-sample t tests between groups with Bonferroni-level intervals.

    diff = mean(g1) - mean(g2), t = diff / sqrt(v1 + v2) with v = s^2/n,
    Welch df; p is two-sided and unadjusted. The interval level is
    1 - alpha / (number of pairs) unless ``level`` is given. Without listed
    ``pairs`` all groups are compared; the number of pairs is then that of
    the ``by`` group and is returned as ``pairs``.
    """
    keys = _by(by)
    gm = group_moments(df, value, group, keys).where(F.col("n") >= 2)
    pr = welch_pairs(gm, group, keys, pairs)
    if pairs is None:
        count = gm.groupBy(*keys).agg((F.count("*") * (F.count("*") - 1) / 2).cast("long").alias("pairs"))
        pr = join_groups(pr, count, keys)
    number = F.col("pairs") if pairs is None else F.lit(len(pairs))
    tail = alpha / (2 * number) if level is None else F.lit((1 - level) / 2)
    diff = F.col("mean1") - F.col("mean2")
    ok = F.col("_vs") > 0
    t = F.when(ok, diff / F.sqrt(F.col("_vs")))
    pr = pr.withColumn("diff", diff).withColumn("t", t)
    half = dist.t_ppf(1 - tail, F.col("df")) * F.sqrt(F.col("_vs"))
    return pr.select(*keys, *(["pairs"] if pairs is None else []), F.col("g1").alias("m1"), F.col("g2").alias("m2"), "diff", "t", "df",
                     F.when(ok, dist.t_two_sided(F.col("t"), F.col("df"))).alias("p"),
                     F.when(ok, F.col("diff") - half).alias("ci_low"),
                     F.when(ok, F.col("diff") + half).alias("ci_high"))


def anova_from_moments(gm: DataFrame, by=()) -> DataFrame:
    """One-way ANOVA from per-group (n, mean, var) rows."""
    keys = _by(by)
    w = Window.partitionBy(*keys)
    gm = gm.withColumn("_ss", F.coalesce(F.col("var") * (F.col("n") - 1), F.lit(0.0)))
    gm = gm.withColumn("_grand", F.try_divide(F.sum(F.col("n") * F.col("mean")).over(w), F.sum("n").over(w)))
    g = gm.groupBy(*keys).agg(
        F.count("*").alias("k"), F.sum("n").alias("n_total"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("_grand"), 2)).alias("ss_between"),
        F.sum("_ss").alias("ss_within"), F.sum(F.col("n") * F.pow("mean", F.lit(2))).alias("_size"))
    g = g.where((F.col("k") >= 2) & (F.col("n_total") > F.col("k")))
    g = g.withColumn("df1", F.col("k") - 1).withColumn("df2", F.col("n_total") - F.col("k"))
    # Spread that is only rounding of equal values counts as none.
    f = F.when(F.col("ss_within") > 1e-24 * F.col("_size"),
               F.try_divide(F.try_divide(F.col("ss_between"), F.col("df1")),
                            F.try_divide(F.col("ss_within"), F.col("df2"))))
    g = g.withColumn("f", f)
    return g.withColumn("p", dist.f_sf(F.col("f"), F.col("df1"), F.col("df2")))


def anova(df: DataFrame, value: str, group: str, by=()) -> DataFrame:
    """One-way ANOVA of value by group, within each ``by`` group."""
    keys = _by(by)
    out = anova_from_moments(group_moments(df, value, group, keys), keys)
    return out.select(*keys, "k", "n_total", "ss_between", "ss_within", "df1", "df2", "f", "p")


def levene(df: DataFrame, value: str, group: str, by=(), center: str = "median") -> DataFrame:
    """Levene's test: ANOVA of abs(x - centre of its group); centre median (type 7) or mean."""
    keys = _by(by)
    m = measurements(df, value, keys + [group])
    if center == "median":
        c = m.groupBy(*keys, group).agg(F.percentile("x", 0.5).alias("_c"))
    else:
        c = m.groupBy(*keys, group).agg(F.avg("x").alias("_c"))
    d = join_groups(m, c, keys + [group]).withColumn("d", F.abs(F.col("x") - F.col("_c")))
    out = anova_from_moments(group_moments(d, "d", group, keys), keys)
    return out.select(*keys, F.lit(center).alias("center"), "df1", "df2", "f", "p")


def welch_anova_from_moments(gm: DataFrame, by=()) -> DataFrame:
    keys = _by(by)
    gm = gm.where((F.col("n") >= 2) & (F.col("var") > 0)).withColumn("_w", F.col("n") / F.col("var"))
    w = Window.partitionBy(*keys)
    gm = (gm.withColumn("_wsum", F.sum("_w").over(w))
            .withColumn("_mt", F.try_divide(F.sum(F.col("_w") * F.col("mean")).over(w), F.sum("_w").over(w))))
    g = gm.groupBy(*keys).agg(
        F.count("*").alias("k"),
        F.sum(F.col("_w") * F.pow(F.col("mean") - F.col("_mt"), 2)).alias("_num"),
        F.sum(F.try_divide(F.pow(1 - F.try_divide(F.col("_w"), F.col("_wsum")), 2), F.col("n") - 1)).alias("_hs"))
    g = g.where(F.col("k") >= 2)
    k = F.col("k").cast("double")
    h = F.try_divide(F.col("_hs"), k * k - 1)
    g = g.withColumn("_h", h)
    g = (g.withColumn("f", F.try_divide(F.col("_num"), (k - 1) * (1 + 2 * (k - 2) * F.col("_h"))))
          .withColumn("df1", k - 1).withColumn("df2", F.try_divide(F.lit(1.0), 3 * F.col("_h"))))
    return g.withColumn("p", dist.f_sf(F.col("f"), F.col("df1"), F.col("df2")))


def welch_anova(df: DataFrame, value: str, group: str, by=()) -> DataFrame:
    """Welch's one-way test without equal variances (groups with n >= 2 and s^2 > 0)."""
    keys = _by(by)
    out = welch_anova_from_moments(group_moments(df, value, group, keys), keys)
    return out.select(*keys, "k", "f", "df1", "df2", "p")


def games_howell(df: DataFrame, value: str, group: str, by=(), level: float = 0.95, rest: bool = False) -> DataFrame:
    """Games-Howell pairwise comparisons.

    estimate = mean(g2) - mean(g1), se = sqrt((v1 + v2)/2) with v = s^2/n,
    q = abs(estimate)/se on Welch df; p and interval from the studentized
    range for k groups (those with n >= 2 and s^2 > 0). With ``rest`` each
    group is compared with all others together (g1 is NULL), which the
    studentized range covers too: use it where groups are many, since pairs
    grow with the square of their number.
    """
    keys = _by(by)
    gm = group_moments(df, value, group, keys).where((F.col("n") >= 2) & (F.col("var") > 0))
    gm = gm.withColumn("_k", F.count("*").over(Window.partitionBy(*keys)))
    pr = welch_rest(gm, group, keys) if rest else welch_pairs(gm, group, keys)
    kk = gm.select(*keys, "_k").distinct()
    # each pair row runs two studentized-range quadratures
    pr = spread(join_groups(pr, kk, keys))
    se = F.sqrt(F.col("_vs") / 2)
    est = F.col("mean2") - F.col("mean1")
    pr = pr.withColumn("estimate", est).withColumn("_se", se)
    pr = pr.withColumn("q", F.try_divide(F.abs(F.col("estimate")), F.col("_se")))
    r = dist.tukey_ppf(F.lit(level), F.col("_k"), F.col("df"))
    pr = pr.withColumn("_r", r)
    return pr.select(*keys, "g1", "g2", "estimate", "q", "df",
                     dist.tukey_sf(F.col("q"), F.col("_k"), F.col("df")).alias("p"),
                     (F.col("estimate") - F.col("_r") * F.col("_se")).alias("ci_low"),
                     (F.col("estimate") + F.col("_r") * F.col("_se")).alias("ci_high"))


def qq_points(df: DataFrame, value: str, by=(), tie=(), large: bool = False) -> DataFrame:
    """Normal Q-Q coordinates with the line through the quartiles.

    Rank i orders each group by value then ``tie``; p = (i - a)/(n + 1 - 2a)
    with a = 3/8 for n <= 10 else 1/2; z = Phi^-1(p). The line has slope
    (q3 - q1)/(z75 - z25) and passes through (z25, q1). Carries p, n and slope.
    Each group is sorted in one task, or over many with ``large``.
    """
    keys = _by(by)
    d = df.withColumn("_x", finite(F.col(value).cast("double"))).where(F.col("_x").isNotNull())
    if large:
        d = rank_across_tasks(d, ["_x", *tie], keys)

        def quantile(q: float) -> Column:
            at = 1 + (F.col("n") - 1) * q
            low, high = (F.max(F.when(F.col("i") == edge, F.col("_x"))) for edge in (F.floor(at), F.ceil(at)))
            return low + F.max(at - F.floor(at)) * (high - low)

        d = attach_groups(d, d.groupBy(*keys).agg(F.array(quantile(0.25), quantile(0.75)).alias("_q")), keys)
    else:
        w = Window.partitionBy(*keys).orderBy(F.col("_x"), *[F.col(t) for t in tie])
        wg = Window.partitionBy(*keys)
        d = (d.withColumn("i", F.row_number().over(w))
              .withColumn("n", F.count("*").over(wg))
              .withColumn("_q", F.percentile(F.col("_x"), [0.25, 0.75]).over(wg)))
    n = F.col("n").cast("double")
    a = F.when(n <= 10, F.lit(0.375)).otherwise(F.lit(0.5))
    d = d.withColumn("p", (F.col("i") - a) / (n + 1 - 2 * a)).withColumn("z", dist.norm_ppf(F.col("p")))
    z25, z75 = S.norm_ppf(0.25), S.norm_ppf(0.75)
    slope = (F.col("_q")[1] - F.col("_q")[0]) / F.lit(z75 - z25)
    d = d.withColumn("slope", slope).withColumn("intercept", F.col("_q")[0] - F.col("slope") * F.lit(z25))
    d = d.withColumn("line_y", F.col("intercept") + F.col("slope") * F.col("z"))
    return d.drop("_q", "_x").withColumn("i", F.col("i").cast("int"))


def qq_envelope(qq: DataFrame, value: str, level: float = 0.95) -> DataFrame:
    """Pointwise envelope line_y -/+ c (slope / phi(z)) sqrt(p(1-p)/n); flags points outside."""
    c = S.norm_ppf(1 - (1 - level) / 2)
    se = (F.col("slope") / dist.norm_pdf(F.col("z"))) * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
    q = qq.withColumn("_se", se)
    q = (q.withColumn("lower", F.col("line_y") - c * F.col("_se"))
          .withColumn("upper", F.col("line_y") + c * F.col("_se")))
    v = F.col(value)
    return q.withColumn("outside", (v < F.col("lower")) | (v > F.col("upper"))).drop("_se")


def _poly_col(coefs, x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for cf in reversed(coefs[:-1]):
        acc = acc * x + F.lit(cf)
    return acc


def shapiro_wilk(df: DataFrame, value: str, by=()) -> DataFrame:
    """Shapiro-Wilk W and p per group (Royston 1995, AS R94); NULL outside 3 <= n <= 5000.

    Weights come from normal scores m_j = Phi^-1((j - 3/8)/(n + 1/4)) with
    polynomial corrections of the two extreme weights. One window ranks each
    group that the test covers (larger ones are only counted) and one
    aggregate collects every sum the statistic needs, so the weights are never
    materialised as an array.
    """
    keys = _by(by)
    r = df.withColumn("x", finite(F.col(value).cast("double"))).where(F.col("x").isNotNull())
    sizes = r.groupBy(*keys).agg(F.count("*").alias("n"), F.var_pop("x").alias("_vp"), F.min("x").alias("_min"),
                                 F.max("x").alias("_max"))
    r = join_groups(r.select(*keys, "x"), sizes.where("n BETWEEN 3 AND 5000").select(*keys, "n"), keys)
    r = r.withColumn("i", F.row_number().over(Window.partitionBy(*keys).orderBy("x")))
    n = F.col("n").cast("double")
    i = F.col("i").cast("double")
    j = F.least(i, n + 1 - i)
    sign = F.when(i < n + 1 - i, -1.0).when(i > n + 1 - i, 1.0).otherwise(0.0)
    r = r.withColumn("_j", j).withColumn("_s", sign)
    r = r.withColumn("_m", dist.norm_ppf((F.col("_j") - 0.375) / (n + 0.25)))
    i1 = F.when(n > 5, 3.0).otherwise(2.0)
    rest = (F.col("_j") >= i1) & (F.col("_s") != 0)
    g = r.groupBy(*keys).agg(
        F.sum(F.when(F.col("_s") < 0, F.col("_m") * F.col("_m"))).alias("_half"),
        F.sum(F.when(rest, F.col("_s") * F.col("_m") * F.col("x"))).alias("_srest"),
        F.sum(F.when(rest & (F.col("_s") < 0), F.col("_m") * F.col("_m"))).alias("_mrest"),
        F.sum(F.when(F.col("_j") == 1, F.col("_s") * F.col("x"))).alias("_x1"),
        F.sum(F.when(F.col("_j") == 2, F.col("_s") * F.col("x"))).alias("_x2"))
    g = join_groups(sizes, g, keys, "left")
    n = F.col("n").cast("double")
    summ2 = 2 * F.col("_half")
    m1 = dist.norm_ppf((1 - 0.375) / (n + 0.25))
    m2 = dist.norm_ppf((2 - 0.375) / (n + 0.25))
    rsn = 1 / F.sqrt(n)
    g = g.withColumn("_summ2", summ2).withColumn("_m1", m1).withColumn("_m2", m2)
    ss2 = F.sqrt(F.col("_summ2"))
    a1 = F.when(n == 3, F.lit(0.5 ** 0.5)).otherwise(_poly_col(S.SW_C1, rsn) - F.col("_m1") / ss2)
    a2 = -F.col("_m2") / ss2 + _poly_col(S.SW_C2, rsn)
    g = g.withColumn("_a1", a1).withColumn("_a2", a2)
    fac = F.when(n > 5, F.sqrt((F.col("_summ2") - 2 * F.col("_m1") ** 2 - 2 * F.col("_m2") ** 2)
                               / (1 - 2 * F.col("_a1") ** 2 - 2 * F.col("_a2") ** 2))).otherwise(
        F.sqrt((F.col("_summ2") - 2 * F.col("_m1") ** 2) / (1 - 2 * F.col("_a1") ** 2)))
    g = g.withColumn("_fac", fac)
    use2 = n > 5
    numer = (F.col("_a1") * F.col("_x1")
             + F.when(use2, F.col("_a2") * F.col("_x2")).otherwise(0.0)
             - F.when(n > 3, F.coalesce(F.col("_srest"), F.lit(0.0)) / F.col("_fac")).otherwise(0.0))
    ssa = 2 * (F.col("_a1") ** 2 + F.when(use2, F.col("_a2") ** 2).otherwise(0.0)
               + F.when(n > 3, F.coalesce(F.col("_mrest"), F.lit(0.0)) / F.col("_fac") ** 2).otherwise(0.0))
    ssx = F.col("_vp") * n
    ok = (n >= 3) & (n <= 5000) & (F.col("_max") > F.col("_min"))
    wstat = F.when(ok, F.least(F.lit(1.0), numer * numer / (ssa * ssx)))
    g = g.withColumn("w", wstat)
    return g.select(*keys, "n", "w", F.when(ok, dist.shapiro_p(F.col("w"), n)).alias("p"))
