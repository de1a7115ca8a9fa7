import pytest
from pyspark.sql import functions as F

from cairn.operators import patterns as P
from cairn.operators import prepare as PR


@pytest.fixture(scope="module")
def table(spark):
    rows = [(1, "a", "3", 1.0, 4.0), (2, "a", "x", 2.0, None), (3, "b", None, 3.0, 6.0), (3, "b", None, 3.0, 6.0)]
    return spark.createDataFrame(rows, "id int, g string, t string, v1 double, v2 double")


def test_project_and_cast(table):
    out = PR.cast_columns(PR.project(table, keep=["id", "t", "g"], drop=["g"], rename={"id": "key"}), {"t": "int"})
    assert out.columns == ["key", "t"] and [r["t"] for r in out.orderBy("key").collect()] == [3, None, None, None]


def test_long_and_wide_are_inverse(table):
    long = PR.to_long(table.distinct(), ["id"], ["v1", "v2"], "name", "v")
    assert long.count() == 6
    back = PR.to_wide(long, ["id"], "name", "v", ["v1", "v2"]).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 1.0, 4.0), (2, 2.0, None), (3, 3.0, 6.0)]


def test_rows_are_zipped_by_position(spark, table):
    other = spark.createDataFrame([("z",), ("y",), ("x",)], "w string")
    out = PR.zip_rows(table.select("id"), other, ["id"], [F.desc("w")]).collect()
    assert sorted(tuple(r) for r in out) == [(1, "z"), (2, "y"), (3, "x")]


def test_distinct_values_and_preview(table):
    assert sorted(r["g"] for r in PR.distinct_values(table, ["g"]).collect()) == ["a", "b"]
    assert [r["id"] for r in PR.preview(table, 2, [F.desc("v1"), "id"]).collect()] == [3, 3]


def test_series_align_on_common_keys(table):
    a, b = table.select("id", "v1").distinct(), table.where("id > 1").select("id", F.col("v2").alias("v1")).distinct()
    assert sorted(tuple(r) for r in PR.align_series({"a": a, "b": b}, "id", "v1").collect()) == [(2, 2.0, None), (3, 3.0, 6.0)]


def test_center_by_group(spark):
    df = spark.createDataFrame([("p", [1.0, 2.0]), ("p", [3.0, 6.0]), ("q", [5.0, 5.0])], "g string, f array<double>")
    assert sorted(tuple(r["centered"]) for r in PR.center(df, "f", ["g"]).collect()) == [(-1.0, -2.0), (0.0, 0.0), (1.0, 2.0)]


def test_baskets_from_long(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "c")], "t int, i string")
    assert sorted((r["tid"], r["items"]) for r in P.baskets_from_long(df, "t", "i").collect()) == [(1, ["a", "b"]), (2, ["c"])]
