"""Stored station climate pages: tables, series, latest wide table and tests.

Each page holds a year table and a data table (12 months and the annual
mean); rows pair by position. For every station the most recent page that
yields any series row is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import dist
from cairn.operators import describe as D
from cairn.operators import inference as I
from cairn.operators import prepare as PR
from cairn.operators import regression as R
from cairn.sources import html as H
from cairn.session import checkpoint_root, read_table

MONTH_COLS = [f"m{m}" for m in range(1, 13)]
WIDE_COLS = MONTH_COLS + ["year_avg"]


def spring_mean() -> Column:
    """Mean of March to May weighted by their days (31, 30, 31)."""
    return (31 * F.col("m3") + 30 * F.col("m4") + 31 * F.col("m5")) / 92.0


def station_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_pages")


def station_page_tables(spark, folder):
    return H.html_tables(station_pages(spark, folder))


def station_page_series(spark, folder):
    s = H.series_from_tables(station_pages(spark, folder), keep=["page_id", "station_id"])
    return s.select("page_id", "station_id", F.col("key").alias("year"), "col_no", "value")


def page_wide(pages: DataFrame) -> DataFrame:
    """(station_id, page_id, fetched_at, year, m1..m12, year_avg) for every paired page row."""
    rows = H.paired_rows(pages, keep=["page_id", "station_id", "fetched_at"])
    rows = rows.withColumn("year", H.whole_number(F.try_element_at("key_cells", F.lit(1))["text"]))
    rows = rows.where(F.col("year").isNotNull())
    vals = [H.decimal_value(F.try_element_at("value_cells", F.lit(i))["text"]).alias(c)
            for i, c in enumerate(WIDE_COLS, start=1)]
    return rows.select("station_id", "page_id", "fetched_at", "year", *vals)


def latest_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each station's most recent usable page (latest fetched_at, ties larger page_id)."""
    # parsing is the costly part: the parsed rows are stored once for all that read them
    checkpoint_root(spark)
    wide = page_wide(station_pages(spark, folder)).checkpoint()
    # a partial aggregate picks the page, so a station with very many stored
    # pages never gathers in one task; the pick has one row per station
    pick = wide.groupBy("station_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("_p"))
    pick = pick.select(F.col("_p.page_id").alias("page_id"))
    return wide.join(pick, "page_id", "left_semi").drop("fetched_at")


def station_page_latest_wide(spark, folder):
    return latest_wide(spark, folder).select("station_id", "page_id", "year", *WIDE_COLS)


def _cells(wide: DataFrame) -> DataFrame:
    """(station_id, year, col_no, x) for every cell, col_no 13 = annual mean."""
    stack = wide.select("station_id", "year", F.posexplode(F.array(*[F.col(c) for c in WIDE_COLS])).alias("_i", "x"))
    return stack.select("station_id", "year", (F.col("_i") + 1).cast("int").alias("col_no"), "x")


def _long(wide: DataFrame) -> DataFrame:
    """The non-null cells of ``_cells``."""
    return _cells(wide).where(F.col("x").isNotNull())


def station_climate_profile(spark, folder):
    """Twelve statistics and an outlier count per station and column of the latest page."""
    cells = _cells(latest_wide(spark, folder))
    return D.profile(cells, "x", ["station_id", "col_no"], outliers=True, empty_groups=True)


def station_climate_outliers(spark, folder):
    """The cells outside the Tukey fences of their station and column."""
    long = _long(latest_wide(spark, folder))
    return D.iqr_outliers(long, "x", ["station_id", "col_no"]).select("station_id", "col_no", "year", "x",
                                                                        "lower", "upper")


def station_climate_normality(spark, folder):
    """Normality screen and Shapiro-Wilk test per station and column of the latest page."""
    long = _long(latest_wide(spark, folder))
    keys = ["station_id", "col_no"]
    screen = D.normality_screen(D.profile(long, "x", keys), keys)
    sw = I.shapiro_wilk(long, "x", keys).withColumnRenamed("w", "shapiro_w").withColumnRenamed("p", "shapiro_p")
    return D.join_groups(screen, sw, keys)


def station_climate_tests(spark, folder, level: float = 0.9):
    wide = latest_wide(spark, folder)
    x = F.col("year_avg")
    g = wide.groupBy("station_id").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("_s"), F.var_samp(x).alias("_v"),
        F.avg(F.when(F.col("m3").isNotNull() & F.col("m4").isNotNull() & F.col("m5").isNotNull(), spring_mean()))
        .alias("spring_mean"))
    ok = F.col("n") >= 2
    se = F.col("_s") / F.sqrt(F.col("n"))
    half = dist.t_ppf(F.lit(1 - (1 - level) / 2), F.col("n") - 1) * se
    g = g.withColumn("ci_low", F.when(ok, F.col("mean") - half)).withColumn("ci_high", F.when(ok, F.col("mean") + half))
    for mu in (0, 10, 50):
        z = F.when(ok & (F.col("_s") > 0), (F.col("mean") - mu) / se)
        g = g.withColumn(f"z_p{mu}", dist.norm_sf(F.abs(z)))
    for s2 in (1, 4, 9):
        chi = (F.col("n") - 1) * F.col("_v") / s2
        g = g.withColumn(f"chi_p{s2}", F.when(ok, dist.chi2_sf(chi, F.col("n") - 1)))
    return g.select("station_id", "n", F.when(F.col("n") > 0, F.col("mean")).alias("mean"), "ci_low", "ci_high",
                    "z_p0", "z_p10", "z_p50", "chi_p1", "chi_p4", "chi_p9", "spring_mean")


def _country_values(spark, folder) -> DataFrame:
    """Annual means with the station's country; stations with fewer than two values dropped."""
    wide = latest_wide(spark, folder).where(F.col("year_avg").isNotNull())
    stations = read_table(spark, folder, "stations").select("station_id", "country").where(F.col("country").isNotNull())
    v = wide.select("station_id", "year", "year_avg").join(stations, "station_id")
    w = Window.partitionBy("station_id")
    return v.withColumn("_n", F.count("*").over(w)).where(F.col("_n") >= 2).drop("_n")


def country_annual_anova(spark, folder):
    v = _country_values(spark, folder)
    keys = ["country"]
    a = I.anova(v, "year_avg", "station_id", keys).select("country", "k", "n_total", F.col("f").alias("f_anova"),
                                                          F.col("p").alias("p_anova"))
    lm = I.levene(v, "year_avg", "station_id", keys, "median").select(
        "country", F.col("f").alias("f_levene_median"), F.col("p").alias("p_levene_median"))
    la = I.levene(v, "year_avg", "station_id", keys, "mean").select(
        "country", F.col("f").alias("f_levene_mean"), F.col("p").alias("p_levene_mean"))
    wa = I.welch_anova(v, "year_avg", "station_id", keys).select(
        "country", F.col("f").alias("f_welch"), F.col("df2").alias("df2_welch"), F.col("p").alias("p_welch"))
    return a.join(lm, "country", "left").join(la, "country", "left").join(wa, "country", "left")


def country_residual_normality(spark, folder):
    """Shapiro-Wilk test of the station-mean residuals of each country."""
    v = _country_values(spark, folder)
    r = R.factor_residuals(v, "station_id", "year_avg", ["country"])
    return I.shapiro_wilk(r, "residual", ["country"])


def country_games_howell(spark, folder):
    """Is a station warmer or colder than the rest of its country? One Games-Howell comparison per station."""
    found = I.games_howell(_country_values(spark, folder), "year_avg", "station_id", ["country"], rest=True)
    return found.drop("g1").withColumnRenamed("g2", "station_id")


def month_points(wide: DataFrame, years: int = 10) -> DataFrame:
    """(station_id, year, x, y): months 1 to 9 of each station's latest years without gaps in them."""
    months = [f"m{m}" for m in range(1, 10)]
    full = wide.where(F.forall(F.array(*[F.col(c) for c in months]), lambda x: x.isNotNull()))
    w = Window.partitionBy("station_id").orderBy(F.desc("year"))
    recent = full.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= years)
    pts = recent.select("station_id", "year", F.posexplode(F.array(*[F.col(c) for c in months])).alias("_i", "y"))
    return pts.select("station_id", "year", (F.col("_i") + 1).cast("double").alias("x"), "y")


def station_month_regression(spark, folder, years: int = 10, level: float = 0.9):
    pts = month_points(latest_wide(spark, folder), years)
    keys = ["station_id"]
    q = R.fit_quality(pts, "x", "y", keys)
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    q = q.withColumn("r", r)
    q = q.withColumn("t_r", F.when(F.abs(F.col("r")) < 1, F.col("r") / F.sqrt((1 - F.col("r") ** 2) / (F.col("n") - 2))))
    half = dist.t_ppf(F.lit(1 - (1 - level) / 2), F.col("n") - 2) * F.col("s_yx") / F.sqrt(F.col("sxx"))
    q = q.withColumn("_half", F.when(F.col("sxx") > 0, half))
    res = R.factor_residuals(pts, "x", "y", keys)
    dw = R.durbin_watson(res, "residual", ["year", "x"], keys).select("station_id", F.col("d").alias("dw"))
    out = q.join(dw, "station_id", "left")
    return out.select("station_id", "n", "r", "t_r", "b0", "b1", "sst", "ssr", "sse", "r2", "s_yx",
                      (F.col("b1") - F.col("_half")).alias("b1_low"), (F.col("b1") + F.col("_half")).alias("b1_high"),
                      "dw")


def page_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Residuals of the country ANOVA and of the month regression, rounded to nine decimals.

    Returns model ('country' or 'month'), grp (the country, or the station as
    text), station_id, year, col_no (13 for annual means) and residual.
    """
    country = R.factor_residuals(_country_values(spark, folder), "station_id", "year_avg", ["country"]).select(
        F.lit("country").alias("model"), F.col("country").alias("grp"), "station_id", "year",
        F.lit(13).alias("col_no"), "residual")
    month = R.factor_residuals(month_points(latest_wide(spark, folder)), "x", "y", ["station_id"]).select(
        F.lit("month").alias("model"), F.col("station_id").cast("string").alias("grp"), "station_id", "year",
        F.col("x").cast("int").alias("col_no"), "residual")
    return country.unionByName(month).withColumn("residual", F.round("residual", 9))


def page_residual_qq(spark, folder):
    """Do the residuals of both models follow a normal distribution? Q-Q points with a 95% envelope."""
    # the residuals of a country can be a large share of all
    points = I.qq_points(page_residuals(spark, folder), "residual", ["model", "grp"], ["station_id", "year", "col_no"], large=True)
    return I.qq_envelope(points, "residual", 0.95).select(
        "model", "grp", "station_id", "year", "col_no", "residual", "i", "z", "line_y", "lower", "upper", "outside")


def page_residual_histogram(spark, folder):
    """Histogram of the residuals of both models; larger groups get more bins."""
    return D.pretty_histogram(page_residuals(spark, folder), "residual", None, ["model", "grp"], slack=1e-7)


def station_trio_aligned(spark, folder):
    wide = latest_wide(spark, folder).where(F.col("year_avg").isNotNull()).select("station_id", "year", "year_avg")
    counts = wide.groupBy("station_id").agg(F.count("*").alias("_n"))
    top = counts.orderBy(F.desc("_n"), "station_id").limit(3)
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("_n"), "station_id")))
    # three rows at most
    picks = ranked.select("station_id", "_r")
    sel = wide.join(F.broadcast(picks), "station_id")
    parts = [sel.where(F.col("_r") == i).select("year", F.col("station_id").alias(f"s{i}"),
                                                 F.col("year_avg").alias(f"a{i}")) for i in (1, 2, 3)]
    return parts[0].join(parts[1], "year").join(parts[2], "year").select("year", "s1", "a1", "s2", "a2", "s3", "a3")


def station_year_slice(spark, folder, first: int = 39, last: int = 138):
    wide = latest_wide(spark, folder)
    s = PR.slice_rows(wide, ["year"], first, last, by=["station_id"], name="pos")
    return s.select("station_id", F.col("pos").cast("int").alias("pos"), "year", "year_avg")


# Reference SQL (DuckDB, RE2 regular expressions) for the cell table.
STATION_PAGE_TABLES_SQL = r"""
WITH p AS (
  SELECT page_id,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(html,
           '(?s)<!--.*?-->', '', 'g'), '(?s)<!--.*$', ''),
           '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'), '(?is)<script\b.*$', '') AS h
  FROM station_pages),
t AS (SELECT page_id, regexp_extract_all(h, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1) AS tl FROM p),
t1 AS (SELECT page_id, unnest(tl) AS tbl, unnest(range(1, len(tl) + 1)) AS table_no FROM t),
r AS (SELECT page_id, table_no, regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS rl FROM t1),
r1 AS (SELECT page_id, table_no, unnest(rl) AS row_html, unnest(range(1, len(rl) + 1)) AS row_no FROM r),
c AS (SELECT page_id, table_no, row_no, regexp_extract_all(row_html, '(?is)<t[dh]\b[^>]*>.*?</t[dh]\s*>', 0) AS cl
      FROM r1),
c1 AS (SELECT page_id, table_no, row_no, unnest(cl) AS cell, unnest(range(1, len(cl) + 1)) AS col_no FROM c)
SELECT page_id, table_no::INT AS table_no, row_no::INT AS row_no, col_no::INT AS col_no,
       lower(regexp_extract(cell, '(?is)^<(t[dh])', 1)) = 'th' AS is_header,
       regexp_replace(regexp_replace(regexp_replace(regexp_extract(cell, '(?is)^<t[dh]\b[^>]*>(.*)</t[dh]\s*>$', 1),
         '<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^\s+|\s+$', '', 'g') AS text
FROM c1
"""

STATION_PAGE_SERIES_SQL = r"""
WITH cells AS (""" + STATION_PAGE_TABLES_SQL + r"""),
y AS (SELECT page_id, row_no, CAST(text AS INTEGER) AS year FROM cells
      WHERE table_no = 1 AND col_no = 1 AND regexp_full_match(text, '[+-]?[0-9]+')),
r2 AS (SELECT DISTINCT page_id, row_no FROM cells WHERE table_no = 2),
g AS (SELECT y.page_id, y.row_no, y.year, c.col_no FROM y JOIN r2 USING (page_id, row_no)
      CROSS JOIN range(1, 14) c(col_no)),
v AS (SELECT page_id, row_no, col_no, text FROM cells WHERE table_no = 2)
SELECT g.page_id, p.station_id, g.year, g.col_no::INT AS col_no,
       CASE WHEN regexp_full_match(v.text, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
            THEN CAST(replace(v.text, ',', '.') AS DOUBLE) END AS value
FROM g JOIN station_pages p USING (page_id) LEFT JOIN v USING (page_id, row_no, col_no)
"""

STATION_PAGE_LATEST_WIDE_SQL = r"""
WITH s AS (""" + STATION_PAGE_SERIES_SQL + r"""),
pg AS (SELECT DISTINCT s.page_id, s.station_id, p.fetched_at FROM s JOIN station_pages p USING (page_id)),
pick AS (SELECT station_id, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM pg GROUP BY station_id)
SELECT s.station_id, s.page_id, s.year,
  """ + ", ".join(f"max(CASE WHEN col_no = {i} THEN value END) AS m{i}" for i in range(1, 13)) + r""",
  max(CASE WHEN col_no = 13 THEN value END) AS year_avg
FROM s JOIN pick USING (station_id, page_id) GROUP BY s.station_id, s.page_id, s.year
"""

STATION_YEAR_SLICE_SQL = r"""
WITH w AS (""" + STATION_PAGE_LATEST_WIDE_SQL + r"""),
r AS (SELECT station_id, year, year_avg, row_number() OVER (PARTITION BY station_id ORDER BY year) AS pos FROM w)
SELECT station_id, pos::INT AS pos, year, year_avg FROM r WHERE pos BETWEEN 39 AND 138
"""

STATION_TRIO_ALIGNED_SQL = r"""
WITH w AS (SELECT station_id, year, year_avg FROM (""" + STATION_PAGE_LATEST_WIDE_SQL + r""") WHERE year_avg IS NOT NULL),
c AS (SELECT station_id, count(*) AS n FROM w GROUP BY station_id),
t AS (SELECT station_id, row_number() OVER (ORDER BY n DESC, station_id) AS r FROM c QUALIFY r <= 3),
a AS (SELECT w.year, t.station_id, t.r, w.year_avg FROM w JOIN t USING (station_id))
SELECT a1.year, a1.station_id AS s1, a1.year_avg AS a1, a2.station_id AS s2, a2.year_avg AS a2,
       a3.station_id AS s3, a3.year_avg AS a3
FROM a a1 JOIN a a2 ON a2.year = a1.year AND a2.r = 2 JOIN a a3 ON a3.year = a1.year AND a3.r = 3
WHERE a1.r = 1
"""
