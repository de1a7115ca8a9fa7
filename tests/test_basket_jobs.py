from pyspark.sql import functions as F

from cairn.operators import patterns as P
from cairn.plans import baskets


def test_report_writes_the_generators_it_mines(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.001", str(tmp_path / "generators")
    report = baskets.closed_generators_report(spark, folder, path).where("closed_all").select("items", "freq_all")
    made = spark.read.parquet(path)
    closures = made.select(P.item_key(F.col("closure")).alias("items"), F.col("freq").alias("freq_all")).distinct()
    assert sorted(closures.collect()) == sorted(report.collect()) != []


def test_item_matrix_tells_what_a_basket_holds(spark, data_root):
    folder = f"{data_root}/sf0.001"
    held = {r["tid"]: set(r["items"]) for r in baskets.basket_sets(spark, folder).collect()}
    for row in baskets.basket_item_matrix(spark, folder).limit(40).collect():
        values = row.asDict()
        assert {k for k, v in values.items() if v is True} == held[values["tid"]]


def test_stored_counts_take_up_later_baskets(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.001", str(tmp_path / "counts")
    rows = baskets.baskets_late_remine(spark, folder, path).collect()
    tx = baskets.basket_sets(spark, folder)
    least = min(r["freq_base"] for r in rows if r["freq_base"])
    whole = {",".join(r["items"]): r["freq"] for r in P.fp_growth(tx, least).collect()}
    assert {r["items"]: r["freq_all"] for r in rows if r["freq_all"] and r["freq_all"] >= least} == whole
    stored = spark.read.parquet(path).where(F.col("freq") >= least)
    assert {",".join(r["items"]): r["freq"] for r in stored.collect()} == {
        r["items"]: r["freq_base"] for r in rows if r["freq_base"]}
