from pyspark.sql import functions as F

from cairn.operators import prepare as PR
from cairn.sources import html as H

# A made-up page for the test: a commented-out table, a script string holding
# "<table>", a year table, a data table with odd cells, and a cut-off table.
PAGE = ("<html><script>var t='<table><tr><td>9</td></tr></table>';</script>"
        "<!-- <table><tr><td>old</td></tr></table> -->"
        "<TABLE class=y><tr><TH>Year</TH></tr><tr><td> 1990 </td></tr><tr><td>1991</td></tr></TABLE>"
        "<table><tr><th>Jan</th><th>Feb</th></tr><tr><td>1,5</td><td>&nbsp;</td></tr>"
        "<tr><td><b>-2.5</b></td><td>x</td></tr></table><table><tr><td>cut")


def test_html_tables_skip_comments_scripts_and_cut_tables(spark):
    pages = spark.createDataFrame([(1, 10, PAGE)], "page_id bigint, station_id bigint, html string")
    cells = H.html_tables(pages).orderBy("table_no", "row_no", "col_no").collect()
    assert {r["table_no"] for r in cells} == {1, 2}
    assert [r["text"] for r in cells if r["table_no"] == 1] == ["Year", "1990", "1991"]
    assert cells[0]["is_header"] is True
    t2 = [(r["row_no"], r["col_no"], r["text"]) for r in cells if r["table_no"] == 2]
    assert t2 == [(1, 1, "Jan"), (1, 2, "Feb"), (2, 1, "1,5"), (2, 2, ""), (3, 1, "-2.5"), (3, 2, "x")]
    series = H.series_from_tables(pages, keep=["page_id"], columns=3).orderBy("key", "col_no").collect()
    got = [(r["key"], r["col_no"], r["value"]) for r in series]
    assert got == [(1990, 1, 1.5), (1990, 2, None), (1990, 3, None), (1991, 1, -2.5), (1991, 2, None),
                   (1991, 3, None)]


def test_sampling_does_not_depend_on_layout(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    key = ["id", "k"]
    a = PR.split_rows(PR.sample_rows(df, 0.5, 101, key), [0.7, 0.3], 101, key, names=["train", "test"])
    b = PR.split_rows(PR.sample_rows(df.repartition(13).orderBy(F.rand(5)), 0.5, 101, key), [0.7, 0.3], 101, key,
                      names=["train", "test"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = a.count()
    assert abs(kept / 20000 - 0.5) < 0.02
    assert abs(a.where("side = 'train'").count() / kept - 0.7) < 0.02
    c = PR.sample_rows(df, 0.5, 102, key)
    assert c.exceptAll(PR.sample_rows(df, 0.5, 101, key)).count() > 0


def test_number_rows_is_a_global_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    rows = PR.number_rows(df, ["v"], "pos").collect()
    assert sorted((r["pos"], r["v"]) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_top_values_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), ("c",), (None,), (None,), (None,)], "z string")
    top = [(r["rank"], r["z"], r["n"]) for r in PR.top_values(df, "z", 2).orderBy("rank").collect()]
    assert top == [(1, "a", 2), (2, "b", 2)]
    kept = PR.keep_top_values(df, "z", 2).count()
    assert kept == 4
