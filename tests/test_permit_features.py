import duckdb
import pytest

from cairn.plans import permits


def test_feature_association_equals_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = permits.permit_feature_association(spark, folder).drop("p").toPandas().sort_values("feature")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW permits AS SELECT * FROM '{folder}/permits.parquet'")
    wanted = con.sql(permits.PERMIT_FEATURE_ASSOCIATION_SQL).df().sort_values("feature")
    assert len(found) == 5 and list(found.columns) == ["feature", "n", "n_values", "chi2", "df", "cramers_v"]
    for c in found.columns:
        assert found[c].tolist() == (wanted[c].tolist() if c == "feature" else pytest.approx(wanted[c].tolist()))


def test_every_usable_permit_is_scored(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scored = permits.permit_score_all(spark, folder).toPandas()
    assert len(scored) == permits.usable(permits.permits(spark, folder)).count()
    assert ((scored["p_plan_check"] > 0.5) == (scored["prediction"] == "Plan Check")).all()
