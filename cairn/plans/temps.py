"""Monthly temperature readings: cleaning, profiles, tests and month models.

Raw readings arrive with bad months, missing values, sentinels, exact copies
and later corrections. ``latest_readings`` validates them and keeps one
current value per (station, year, month); every other job here starts from
that table. Grouping is by station and calendar month (a group holds one
value per year), by station, or by calendar month across all stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import describe as D
from cairn.operators import inference as I
from cairn.operators import regression as R
from cairn.session import read_table, run_folder

SENTINELS = (999.9, -99.9)  # placeholder values that mean "no reading"
SPRING_DAYS = {3: 31, 4: 30, 5: 31}  # days in March, April and May
GROUP = ["station_id", "month"]


def reject_reason(month, temp):
    """Why a reading is invalid, or NULL when it is valid."""
    return (F.when(month.isNull() | (month < 1) | (month > 12), F.lit("bad_month"))
            .when(temp.isNull() | F.isnan(temp), F.lit("no_value"))
            .when(temp.isin(*SENTINELS), F.lit("sentinel")))


def split_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current readings, rejected rows with reason)."""
    tagged = raw.withColumn("reason", reject_reason(F.col("month"), F.col("temp_c")))
    rejects = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull())
    # max over (loaded_at, temp_c, source): the latest load wins, then the
    # larger value; exact copies collapse in the map-side partial aggregate,
    # so a pile of copies never reaches one task.
    latest = (valid.groupBy("station_id", "year", "month")
              .agg(F.max(F.struct("loaded_at", "temp_c", "source")).alias("_k"))
              .select("station_id", "year", "month", F.col("_k.temp_c").alias("temp_c"),
                      F.col("_k.source").alias("source"), F.col("_k.loaded_at").alias("loaded_at")))
    # The current table is clustered by station once: groupings by station
    # and month or by station then reuse it. After deduplication a station
    # holds at most one row per year and month, so no partition is hot.
    latest = latest.repartition("station_id")
    return latest, rejects


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return split_readings(read_table(spark, folder, "monthly_temps"))[0]


def monthly_temps_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate readings, write the cleaned table and the quarantine, return the cleaned table."""
    latest, rejects = split_readings(read_table(spark, folder, "monthly_temps"))
    out = run_folder(spark, "monthly-temps")
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    latest.write.mode("errorifexists").parquet(f"{out}/latest")
    return spark.read.parquet(f"{out}/latest")


def monthly_temps_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return split_readings(read_table(spark, folder, "monthly_temps"))[1]


def month_wide(latest: DataFrame) -> DataFrame:
    """One row per (station, year): m1..m12 and the mean of all twelve when complete."""
    months = [F.max(F.when(F.col("month") == m, F.col("temp_c"))).alias(f"m{m}") for m in range(1, 13)]
    g = latest.groupBy("station_id", "year").agg(*months, F.count("temp_c").alias("_c"))
    total = sum((F.col(f"m{m}") for m in range(2, 13)), F.col("m1"))
    return g.withColumn("year_avg", F.when(F.col("_c") == 12, total / 12.0)).drop("_c")


def station_month_wide(spark: SparkSession, folder: str) -> DataFrame:
    return month_wide(latest_readings(spark, folder))


def monthly_temp_summary(spark, folder):
    return D.summary(latest_readings(spark, folder), "temp_c", GROUP)


def monthly_temp_profile(spark, folder):
    return D.profile(latest_readings(spark, folder), "temp_c", GROUP)


def monthly_temp_modes(spark, folder):
    return D.modes(latest_readings(spark, folder), "temp_c", GROUP)


def monthly_temp_variance(spark, folder):
    return D.variance(latest_readings(spark, folder), "temp_c", GROUP)


def monthly_temp_exceedance(spark, folder, threshold: float = 0.0):
    return D.exceedance(latest_readings(spark, folder), "temp_c", threshold, GROUP)


def monthly_temp_iqr_outliers(spark, folder):
    out = D.iqr_outliers(latest_readings(spark, folder), "temp_c", GROUP)
    return out.select("station_id", "month", "year", "temp_c", "lower", "upper")


def monthly_temp_box_stats(spark, folder):
    return D.box_stats(latest_readings(spark, folder), "temp_c", GROUP)


def monthly_temp_histogram(spark, folder):
    return D.histogram(latest_readings(spark, folder), "temp_c", 10, GROUP)


def monthly_temp_pretty_histogram(spark, folder):
    return D.pretty_histogram(latest_readings(spark, folder), "temp_c", 9, GROUP)


def monthly_temp_normality_screen(spark, folder):
    return D.normality_screen(monthly_temp_profile(spark, folder), GROUP)


def monthly_temp_normal_curve(spark, folder):
    return D.normal_curve(latest_readings(spark, folder), "temp_c", 100, GROUP)


def monthly_temp_qq_points(spark, folder):
    q = I.qq_points(latest_readings(spark, folder), "temp_c", GROUP, tie=["year"])
    return q.select("station_id", "month", "year", "temp_c", "i", "z", "line_y")


def monthly_temp_qq_envelope(spark, folder):
    q = I.qq_points(latest_readings(spark, folder), "temp_c", GROUP, tie=["year"])
    e = I.qq_envelope(q, "temp_c", 0.95)
    return e.select("station_id", "month", "year", "lower", "upper", "outside")


def monthly_temp_shapiro(spark, folder):
    return I.shapiro_wilk(latest_readings(spark, folder), "temp_c", GROUP)


def monthly_temp_approx_deciles(spark, folder):
    probs = [round(0.1 * k, 1) for k in range(1, 10)]
    return D.approx_quantiles(latest_readings(spark, folder), "temp_c", probs, ["month"], accuracy=10000)


def spring_weights(latest: DataFrame) -> DataFrame:
    spring = latest.where(F.col("month").isin(*SPRING_DAYS))
    w = F.when(F.col("month") == 3, 31).when(F.col("month") == 4, 30).otherwise(31)
    return spring.withColumn("days", w.cast("double"))


def spring_weighted_mean(spark, folder):
    s = spring_weights(latest_readings(spark, folder))
    out = D.weighted_mean(s, "temp_c", "days", ["station_id", "year"])
    return out.select("station_id", "year", F.col("n").cast("int").alias("months_used"),
                      F.col("weighted_mean").alias("spring_mean"))


def spring_mu(latest: DataFrame) -> DataFrame:
    """Per station: the day-weighted mean of the March, April and May means."""
    m = I.moments(latest.where(F.col("month").isin(*SPRING_DAYS)), "temp_c", GROUP)
    g = m.groupBy("station_id").agg(*[F.max(F.when(F.col("month") == k, F.col("mean"))).alias(f"_m{k}")
                                      for k in SPRING_DAYS])
    mu = (31 * F.col("_m3") + 30 * F.col("_m4") + 31 * F.col("_m5")) / 92.0
    return g.select("station_id", mu.alias("mu"))


def spring_month_t_tests(spark, folder, level: float = 0.9):
    latest = latest_readings(spark, folder)
    m = I.moments(latest.where(F.col("month").isin(*SPRING_DAYS)), "temp_c", GROUP).where(F.col("n") >= 2)
    m = m.join(spring_mu(latest), "station_id", "left")
    alt = (F.when(F.col("month") == 3, "greater").when(F.col("month") == 4, "two.sided")
           .otherwise("less"))
    t = I.t_from_moments(m, F.col("mu"), alt, level)
    return t.select("station_id", "month", "alternative", "mu", "t", "df", "p", "ci_low", "ci_high")


def spring_pairwise_welch(spark, folder):
    latest = latest_readings(spark, folder).where(F.col("month").isin(*SPRING_DAYS))
    pairs = [(3, 4), (4, 5), (3, 5)]
    return I.pairwise_welch(latest, "temp_c", "month", ["station_id"], pairs=pairs, alpha=0.1)


def station_month_anova(spark, folder):
    return I.anova(latest_readings(spark, folder), "temp_c", "month", ["station_id"])


def station_month_levene(spark, folder):
    latest = latest_readings(spark, folder)
    return (I.levene(latest, "temp_c", "month", ["station_id"], "median")
            .unionByName(I.levene(latest, "temp_c", "month", ["station_id"], "mean")))


def station_month_welch_anova(spark, folder):
    return I.welch_anova(latest_readings(spark, folder), "temp_c", "month", ["station_id"])


def station_month_games_howell(spark, folder):
    return I.games_howell(latest_readings(spark, folder), "temp_c", "month", ["station_id"], 0.95)


def annual_values(spark, folder) -> DataFrame:
    """Complete-year annual means per station."""
    return station_month_wide(spark, folder).where(F.col("year_avg").isNotNull())


def annual_mean_ci(spark, folder):
    return I.mean_ci(annual_values(spark, folder), "year_avg", ["station_id"], 0.9)


def annual_z_tests(spark, folder):
    return I.z_test(annual_values(spark, folder), "year_avg", [0, 10, 50], ["station_id"])


def annual_t_tests(spark, folder):
    return I.t_test(annual_values(spark, folder), "year_avg", [0, 10, 50], ["station_id"],
                    "two.sided", 0.9)


def annual_variance_tests(spark, folder):
    return I.variance_test(annual_values(spark, folder), "year_avg", [1, 4, 9], ["station_id"], 0.9, 0.1)


def annual_trend_correlation(spark, folder):
    return R.correlation(annual_values(spark, folder), "year", "year_avg", ["station_id"])


def annual_trend_fit(spark, folder):
    f = R.linear_fit(annual_values(spark, folder), "year", "year_avg", ["station_id"])
    return f.select("station_id", "n", "sxx", "sxy", "b1", "b0")


def annual_trend_quality(spark, folder):
    q = R.fit_quality(annual_values(spark, folder), "year", "year_avg", ["station_id"])
    return q.select("station_id", "sst", "ssr", "sse", "r2", "s_yx")


def annual_trend_slope_ci(spark, folder):
    return R.slope_ci(annual_values(spark, folder), "year", "year_avg", ["station_id"], 0.9)


def annual_trend_fitted_line(spark, folder):
    return R.fitted_line(annual_values(spark, folder), "year", "year_avg", ["station_id"], 0.95)


def month_factor_fit(spark, folder):
    return R.factor_fit(latest_readings(spark, folder), "month", "temp_c", ["station_id"])


def month_factor_residuals(spark, folder):
    r = R.factor_residuals(latest_readings(spark, folder), "month", "temp_c", ["station_id"])
    return r.select("station_id", "year", "month", "temp_c", "fitted", "residual")


def month_factor_durbin_watson(spark, folder):
    r = month_factor_residuals(spark, folder)
    return R.durbin_watson(r, "residual", ["year", "month"], ["station_id"])


def month_factor_dw_pvalue(spark, folder, reps: int = 10000):
    r = month_factor_residuals(spark, folder)
    return R.dw_resample_pvalue(r, "station_id", "month", ["year", "month"], reps=reps)


# Reference SQL (DuckDB dialect) for the jobs whose whole output is plain
# arithmetic. Tables are views named after the parquet tables.

LATEST_READINGS_SQL = """
WITH valid AS (
  SELECT * FROM monthly_temps
  WHERE month BETWEEN 1 AND 12 AND temp_c IS NOT NULL AND NOT isnan(temp_c)
    AND temp_c NOT IN (999.9, -99.9)
)
SELECT station_id, year, month,
       arg_max(temp_c, (loaded_at, temp_c)) AS temp_c,
       arg_max(source, (loaded_at, temp_c, source)) AS source,
       max(loaded_at) AS loaded_at
FROM valid GROUP BY station_id, year, month
"""

REJECTED_READINGS_SQL = """
SELECT station_id, year, month, temp_c, source, loaded_at,
       CASE WHEN month IS NULL OR month < 1 OR month > 12 THEN 'bad_month'
            WHEN temp_c IS NULL OR isnan(temp_c) THEN 'no_value'
            ELSE 'sentinel' END AS reason
FROM monthly_temps
WHERE month IS NULL OR month < 1 OR month > 12 OR temp_c IS NULL OR isnan(temp_c)
   OR temp_c IN (999.9, -99.9)
"""

MONTH_WIDE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT station_id, year,
  {", ".join(f"max(CASE WHEN month = {m} THEN temp_c END) AS m{m}" for m in range(1, 13))},
  CASE WHEN count(temp_c) = 12 THEN
    ({" + ".join(f"max(CASE WHEN month = {m} THEN temp_c END)" for m in range(1, 13))}) / 12.0 END AS year_avg
FROM latest GROUP BY station_id, year
"""

MONTHLY_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT station_id, month, min(temp_c) AS min, quantile_cont(temp_c, 0.25) AS q1,
       quantile_cont(temp_c, 0.5) AS median, avg(temp_c) AS mean,
       quantile_cont(temp_c, 0.75) AS q3, max(temp_c) AS max
FROM latest GROUP BY station_id, month
"""

MONTHLY_VARIANCE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT station_id, month, count(temp_c) AS n, var_samp(temp_c) AS var_samp,
       stddev_samp(temp_c) AS sd_samp, var_pop(temp_c) AS var_pop, stddev_pop(temp_c) AS sd_pop
FROM latest GROUP BY station_id, month
"""

MONTHLY_EXCEEDANCE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT station_id, month, count(*) AS n, count(*) FILTER (WHERE temp_c > 0) AS n_above,
       (count(*) FILTER (WHERE temp_c > 0))::DOUBLE / count(*) AS p_above
FROM latest GROUP BY station_id, month
"""

MONTHLY_MODES_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
c AS (SELECT station_id, month, temp_c, count(*) AS n FROM latest GROUP BY ALL),
m AS (SELECT station_id, month, max(n) AS top FROM c GROUP BY ALL)
SELECT c.station_id, c.month, c.temp_c, c.n FROM c JOIN m USING (station_id, month) WHERE c.n = m.top
"""

MONTHLY_IQR_OUTLIERS_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
q AS (SELECT station_id, month, quantile_cont(temp_c, 0.25) AS q1, quantile_cont(temp_c, 0.75) AS q3
      FROM latest GROUP BY ALL),
f AS (SELECT station_id, month, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT l.station_id, l.month, l.year, l.temp_c, f.lower, f.upper
FROM latest l JOIN f USING (station_id, month) WHERE l.temp_c < f.lower OR l.temp_c > f.upper
"""

SPRING_WEIGHTED_MEAN_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT station_id, year, count(*)::INT AS months_used,
       sum(CASE month WHEN 4 THEN 30 ELSE 31 END * temp_c) / sum(CASE month WHEN 4 THEN 30 ELSE 31 END)
         AS spring_mean
FROM latest WHERE month IN (3, 4, 5) GROUP BY station_id, year
"""

MONTH_FACTOR_FIT_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
lv AS (SELECT station_id, month, count(*) AS n, avg(temp_c) AS mean FROM latest GROUP BY ALL),
b AS (SELECT station_id, arg_min(mean, month) AS base, min(month) AS first FROM lv GROUP BY ALL)
SELECT station_id, month, n, CASE WHEN month = first THEN mean ELSE mean - base END AS coef,
       month = first AS is_intercept
FROM lv JOIN b USING (station_id)
"""

MONTH_FACTOR_RESIDUALS_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
lv AS (SELECT station_id, month, avg(temp_c) AS fitted FROM latest GROUP BY ALL)
SELECT station_id, year, month, temp_c, fitted, temp_c - fitted AS residual
FROM latest JOIN lv USING (station_id, month)
"""

MONTH_FACTOR_DURBIN_WATSON_SQL = f"""
WITH r AS ({MONTH_FACTOR_RESIDUALS_SQL}),
l AS (SELECT station_id, residual AS e,
             lag(residual) OVER (PARTITION BY station_id ORDER BY year, month) AS prev FROM r)
SELECT station_id, count(*) AS n,
       CASE WHEN sum(e * e) > 0 THEN sum((e - prev) * (e - prev)) / sum(e * e) END AS d,
       CASE WHEN sum(e * e) > 0 THEN sum(e * prev) / sum(e * e) END AS rho
FROM l GROUP BY station_id HAVING count(*) >= 2
"""

ANNUAL_TREND_FIT_SQL = f"""
WITH w AS ({MONTH_WIDE_SQL})
SELECT station_id, count(*) AS n, regr_sxx(year_avg, year) AS sxx, regr_sxy(year_avg, year) AS sxy,
       CASE WHEN regr_sxx(year_avg, year) > 0 THEN regr_sxy(year_avg, year) / regr_sxx(year_avg, year) END AS b1,
       avg(year_avg) - CASE WHEN regr_sxx(year_avg, year) > 0
                            THEN regr_sxy(year_avg, year) / regr_sxx(year_avg, year) END * avg(year) AS b0
FROM w WHERE year_avg IS NOT NULL GROUP BY station_id HAVING count(*) >= 2
"""

ANNUAL_TREND_CORRELATION_SQL = f"""
WITH w AS ({MONTH_WIDE_SQL}),
s AS (SELECT station_id, count(*) AS n, regr_sxx(year_avg, year) AS sxx, regr_syy(year_avg, year) AS syy,
             regr_sxy(year_avg, year) AS sxy
      FROM w WHERE year_avg IS NOT NULL GROUP BY station_id HAVING count(*) >= 3),
r AS (SELECT *, CASE WHEN sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
      FROM s)
SELECT station_id, n, r, CASE WHEN abs(r) < 1 THEN r / sqrt((1 - r * r) / (n - 2)) END AS t FROM r
"""

ANNUAL_TREND_QUALITY_SQL = f"""
WITH w AS ({MONTH_WIDE_SQL}),
s AS (SELECT station_id, count(*) AS n, regr_sxx(year_avg, year) AS sxx, regr_syy(year_avg, year) AS syy,
             regr_sxy(year_avg, year) AS sxy
      FROM w WHERE year_avg IS NOT NULL GROUP BY station_id HAVING count(*) >= 3),
q AS (SELECT *, syy AS sst, CASE WHEN sxx > 0 THEN sxy * sxy / sxx END AS ssr FROM s)
SELECT station_id, sst, ssr, greatest(sst - ssr, 0) AS sse, CASE WHEN sst > 0 THEN ssr / sst END AS r2,
       sqrt(greatest(sst - ssr, 0) / (n - 2)) AS s_yx
FROM q
"""

STATION_MONTH_ANOVA_SUMS_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
g AS (SELECT station_id, month, count(*) AS n, avg(temp_c) AS mean,
             coalesce(var_samp(temp_c) * (count(*) - 1), 0) AS ss FROM latest GROUP BY ALL),
t AS (SELECT station_id, sum(n * mean) / sum(n) AS grand FROM g GROUP BY ALL)
SELECT station_id, count(*) AS k, sum(n) AS n_total, sum(n * (mean - grand) * (mean - grand)) AS ss_between,
       sum(ss) AS ss_within, count(*) - 1 AS df1, sum(n) - count(*) AS df2
FROM g JOIN t USING (station_id) GROUP BY station_id HAVING count(*) >= 2 AND sum(n) > count(*)
"""

MONTHLY_PROFILE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
m AS (SELECT station_id, month, temp_c, avg(temp_c) OVER (PARTITION BY station_id, month) AS mu FROM latest)
SELECT station_id, month, count(*) AS n, min(temp_c) AS min, max(temp_c) AS max,
       quantile_cont(temp_c, 0.25) AS q1, quantile_cont(temp_c, 0.75) AS q3,
       quantile_cont(temp_c, 0.75) - quantile_cont(temp_c, 0.25) AS iqr, quantile_cont(temp_c, 0.5) AS median,
       avg(temp_c) AS mean, stddev_samp(temp_c) / sqrt(count(*)) AS se, stddev_samp(temp_c) AS sd,
       CASE WHEN avg(temp_c) <> 0 THEN abs(100 * stddev_samp(temp_c) / avg(temp_c)) END AS cv,
       CASE WHEN stddev_samp(temp_c) > 0 THEN avg((temp_c - mu) ** 3) / stddev_samp(temp_c) ** 3 END AS asymmetry
FROM m GROUP BY station_id, month
"""

MONTHLY_NORMALITY_SCREEN_SQL = f"""
WITH p AS ({MONTHLY_PROFILE_SQL})
SELECT station_id, month,
       CASE WHEN sd IS NOT NULL THEN median - mean END AS median_minus_mean,
       mean - 3 * sd AS low_3sd, mean + 3 * sd AS high_3sd,
       CASE WHEN sd IS NOT NULL THEN min END AS min, CASE WHEN sd IS NOT NULL THEN max END AS max,
       iqr - 1.33 * sd AS iqr_gap
FROM p
"""

MONTHLY_BOX_STATS_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
r AS (SELECT station_id, month, temp_c AS x,
             row_number() OVER (PARTITION BY station_id, month ORDER BY temp_c) AS i,
             count(*) OVER (PARTITION BY station_id, month) AS n FROM latest),
d AS (SELECT *, floor((n + 3) / 2) / 2 AS d2, (n + 1) / 2 AS d3, n + 1 - floor((n + 3) / 2) / 2 AS d4 FROM r),
h AS (SELECT station_id, month, any_value(n) AS n,
             avg(x) FILTER (WHERE i = floor(d2) OR i = ceil(d2)) AS lower_hinge,
             avg(x) FILTER (WHERE i = floor(d3) OR i = ceil(d3)) AS median,
             avg(x) FILTER (WHERE i = floor(d4) OR i = ceil(d4)) AS upper_hinge
      FROM d GROUP BY station_id, month),
f AS (SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lo,
             upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS hi FROM h)
SELECT f.station_id, f.month, f.n,
       min(r.x) FILTER (WHERE r.x >= f.lo AND r.x <= f.hi) AS whisker_low, f.lower_hinge, f.median, f.upper_hinge,
       max(r.x) FILTER (WHERE r.x >= f.lo AND r.x <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE r.x < f.lo OR r.x > f.hi) AS n_outliers
FROM f JOIN r USING (station_id, month)
GROUP BY f.station_id, f.month, f.n, f.lower_hinge, f.median, f.upper_hinge
"""

MONTHLY_HISTOGRAM_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
g AS (SELECT station_id, month, min(temp_c) AS mn, count(*) AS n_all, (max(temp_c) - min(temp_c)) / 10 AS w
      FROM latest GROUP BY ALL),
b AS (SELECT g.*, unnest(CASE WHEN w = 0 THEN [1] ELSE range(1, 11) END) AS bin FROM g),
c AS (SELECT l.station_id, l.month, b.bin, count(*) AS n
      FROM latest l JOIN b ON l.station_id = b.station_id AND l.month = b.month
       AND (b.w = 0 OR l.temp_c >= b.mn + (b.bin - 1) * b.w AND (b.bin = 10 OR l.temp_c < b.mn + b.bin * b.w))
      GROUP BY ALL)
SELECT b.station_id, b.month, b.bin::INT AS bin, b.mn + (b.bin - 1) * b.w AS lo, b.mn + b.bin * b.w AS hi,
       coalesce(c.n, 0) AS n, CASE WHEN b.w > 0 THEN coalesce(c.n, 0) / (b.n_all * b.w) END AS density
FROM b LEFT JOIN c USING (station_id, month, bin)
"""

MONTHLY_PRETTY_HISTOGRAM_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
g AS (SELECT station_id, month, min(temp_c) AS mn, max(temp_c) AS mx, count(*) AS n_all,
             (max(temp_c) - min(temp_c)) / 9 AS cell
      FROM latest GROUP BY ALL HAVING count(*) >= 2 AND max(temp_c) > min(temp_c)),
u0 AS (SELECT *, 10 ** floor(log10(cell)) AS u FROM g),
u1 AS (SELECT *, CASE WHEN 2 * u - cell < 1.5 * (cell - u) THEN 2 * u ELSE u END AS a1 FROM u0),
u2 AS (SELECT *, CASE WHEN 5 * u - cell < 2.75 * (cell - a1) THEN 5 * u ELSE a1 END AS a2 FROM u1),
u3 AS (SELECT *, CASE WHEN 10 * u - cell < 1.5 * (cell - a2) THEN 10 * u ELSE a2 END AS unit FROM u2),
s AS (SELECT *, floor(mn / unit + 1e-7) AS st, ceil(mx / unit - 1e-7) AS en FROM u3),
b AS (SELECT s.*, unnest(range(1, (en - st)::BIGINT + 1)) AS bin FROM s),
c AS (SELECT l.station_id, l.month,
             greatest(1, least((s.en - s.st)::BIGINT, (ceil(l.temp_c / s.unit - 1e-7) - s.st)::BIGINT)) AS bin,
             count(*) AS n
      FROM latest l JOIN s USING (station_id, month) GROUP BY ALL)
SELECT b.station_id, b.month, b.bin::INT AS bin, (b.st + b.bin - 1) * b.unit AS lo, (b.st + b.bin) * b.unit AS hi,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (b.n_all * ((b.st + b.bin) * b.unit - (b.st + b.bin - 1) * b.unit))
         AS density
FROM b LEFT JOIN c USING (station_id, month, bin)
"""

MONTHLY_NORMAL_CURVE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
g AS (SELECT station_id, month, avg(temp_c) AS mu, var_pop(temp_c) AS v, min(temp_c) AS mn, max(temp_c) AS mx
      FROM latest GROUP BY ALL HAVING var_pop(temp_c) > 0),
p AS (SELECT g.*, unnest(range(1, 101)) AS point_no FROM g),
x AS (SELECT *, mn + (point_no - 1) * (mx - mn) / 99 AS x FROM p)
SELECT station_id, month, point_no::INT AS point_no, x, exp(-((x - mu) ** 2) / (2 * v)) / sqrt(2 * pi() * v) AS density
FROM x
"""
