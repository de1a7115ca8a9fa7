"""Annual means of all stations, from stored pages and loaded readings, compared over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import dist
from cairn.operators import inference as I
from cairn.operators import prepare as PR
from cairn.plans import pages, temps
from cairn.session import checkpoint_root, read_table


def annual_means(spark: SparkSession, folder: str) -> DataFrame:
    """(station_id, year, year_avg) of every station; a page's value outranks loaded readings."""
    page = pages.latest_wide(spark, folder).select("station_id", "year", "year_avg", F.lit(1).alias("rank"))
    loaded = temps.station_month_wide(spark, folder).select("station_id", "year", "year_avg", F.lit(0).alias("rank"))
    both = page.unionByName(loaded).where(F.col("year_avg").isNotNull())
    checkpoint_root(spark)
    return both.groupBy("station_id", "year").agg(F.max_by("year_avg", "rank").alias("year_avg")).checkpoint()


def country_warming_report(spark, folder, level: float = 0.9):
    """Countries ranked by the warming that their stations share, in degrees per year.

    Each country has one slope and an intercept for every station, so the
    fit needs only the centred sums of the stations.
    """
    x, y = F.col("year"), F.col("year_avg")
    sums = annual_means(spark, folder).groupBy("station_id").agg(
        F.count("*").alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy")).where("n >= 2")
    places = read_table(spark, folder, "stations").where("country IS NOT NULL").select("station_id", "country")
    fit = sums.join(places, "station_id").groupBy("country").agg(
        F.count("*").alias("n_stations"), F.sum("n").alias("n_values"), F.sum("sxx").alias("sxx"),
        F.sum("sxy").alias("sxy"), F.sum("syy").alias("syy"))
    df = F.col("n_values") - F.col("n_stations") - 1
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    half = dist.t_ppf(F.lit(1 - (1 - level) / 2), F.when(df >= 1, df)) * F.sqrt(sse / F.when(df >= 1, df) / F.col("sxx"))
    out = fit.withColumn("slope", F.col("sxy") / F.col("sxx")).withColumn("_half", half)
    ranked = PR.number_rows(out, [F.desc("slope"), F.col("country")], "rank")
    return ranked.select("country", "n_stations", "n_values", "slope", (F.col("slope") - F.col("_half")).alias("ci_low"),
                         (F.col("slope") + F.col("_half")).alias("ci_high"), F.col("rank").cast("int").alias("rank"))


def by_decade(means: DataFrame) -> DataFrame:
    return means.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))


def station_decade_comparison(spark, folder):
    """Welch tests between all decades of a station, with intervals corrected for their number."""
    tests = I.pairwise_welch(by_decade(annual_means(spark, folder)), "year_avg", "decade", ["station_id"], alpha=0.1)
    return tests.select("station_id", F.col("m1").alias("d1"), F.col("m2").alias("d2"), "pairs",
                        (-F.col("diff")).alias("diff"), (-F.col("t")).alias("t"), "df", "p",
                        (-F.col("ci_high")).alias("ci_low"), (-F.col("ci_low")).alias("ci_high"))


def station_decade_variance_tests(spark, folder):
    """Does a decade vary less or more than the station's whole record?"""
    means = annual_means(spark, folder)
    record = I.moments(means, "year_avg", ["station_id"]).select("station_id", F.col("var").alias("_record"))
    decades = I.group_moments(by_decade(means), "year_avg", "decade", ["station_id"]).where("n >= 2")
    tests = I.variance_from_moments(decades.join(record, "station_id"), F.col("_record"), 0.9)
    return tests.select("station_id", "decade", "alternative", "n", "var", "sigma2", "chi2", "p", "ci_low", "ci_high")
