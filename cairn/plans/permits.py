"""Building permits: cleaning, category encoding, forests and their evaluation.

The model predicts whether a permit needs plan review (permit_category)
from five categorical columns. Cleaning trims the six model columns and
keeps rows whose values are on fixed allow-lists, with zones limited to the
100 most frequent of the whole table.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import classify as C
from cairn.operators import describe as D
from cairn.operators import prepare as PR
from cairn.session import checkpoint_root, run_folder

# Allowed values of the model columns, as exported by the permit office.
PERMIT_TYPES = ("Electrical", "Bldg-Alter/Repair", "Plumbing", "HVAC", "Fire Sprinkler", "Bldg-Addition",
                "Bldg-New", "Grading", "Nonbldg-New", "Swimming-Pool/Spa", "Bldg-Demolition", "Sign",
                "Elevator", "Nonbldg-Alter/Repair", "Pressure Vessel", "Nonbldg-Addition",
                "Nonbldg-Demolition", "Bldg-Relocation")
COUNCIL_DISTRICTS = tuple(str(i) for i in range(1, 16))
PERMIT_SUB_TYPES = ("1 or 2 Family Dwelling", "Commercial", "Apartment", "Onsite", "Special Equipment",
                    "Public Safety Only", "Offsite")
INITIATING_OFFICES = ("METRO", "VAN NUYS", "INTERNET", "WEST LA", "SOUTH LA", "SANPEDRO")
PERMIT_CATEGORIES = ("No Plan Check", "Plan Check")
TOP_ZONES = 100

MODEL_COLUMNS = ["permit_sub_type", "zone", "council_district", "permit_type", "initiating_office",
                 "permit_category"]
FEATURES = MODEL_COLUMNS[:-1]
LABEL = "permit_category"
SAMPLE_FRACTION, SPLIT_WEIGHTS, SEED = 0.5, (0.7, 0.3), 101


PERMITS_SCHEMA = ("permit_nbr string, permit_type string, permit_sub_type string, permit_category string, "
                  "initiating_office string, council_district string, zone string, issue_date timestamp_ntz, "
                  "status string, status_date timestamp_ntz, valuation double, floor_area double, address string, "
                  "work_description string, contractor_id bigint")


def permits(spark: SparkSession, folder: str) -> DataFrame:
    """The permit export read with its declared column types."""
    return spark.read.schema(PERMITS_SCHEMA).parquet(f"{folder.rstrip('/')}/permits.parquet")


def trimmed(raw: DataFrame) -> DataFrame:
    return raw.withColumns({c: PR.trim_ws(c) for c in MODEL_COLUMNS})


def top_zones(raw: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    return PR.top_values(raw.select(PR.trim_ws("zone").alias("zone")), "zone", k)


def usable(raw: DataFrame) -> DataFrame:
    """Trimmed permits whose five feature columns hold allowed values, whatever their category."""
    t = trimmed(raw)
    kept = PR.keep_values(t, {"permit_type": PERMIT_TYPES, "council_district": COUNCIL_DISTRICTS,
                              "permit_sub_type": PERMIT_SUB_TYPES, "initiating_office": INITIATING_OFFICES})
    return PR.keep_top_values(kept, "zone", TOP_ZONES, ranked_on=t.select("zone"))


def categorised(rows: DataFrame) -> DataFrame:
    return PR.keep_values(rows, {LABEL: PERMIT_CATEGORIES})


def clean(raw: DataFrame) -> DataFrame:
    return categorised(usable(raw)).select("permit_nbr", *MODEL_COLUMNS, "status_date")


def permit_clean(spark, folder):
    return clean(permits(spark, folder))


def permit_top_zones(spark, folder):
    return top_zones(permits(spark, folder))


def permit_retention(spark, folder):
    raw = permits(spark, folder)
    return PR.retention(raw, clean(raw))


def permit_value_counts(spark, folder):
    return PR.value_counts(permits(spark, folder), MODEL_COLUMNS, transform=PR.trim_ws)


def permit_category_index(spark, folder):
    return C.category_index(permit_clean(spark, folder), MODEL_COLUMNS)


def permit_district_numbers(spark, folder):
    raw = permits(spark, folder)
    text = PR.trim_ws("council_district")
    num = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    return raw.select("permit_nbr", "council_district", num.alias("district_no"))


def permit_valuation_profile(spark, folder):
    raw = permits(spark, folder).withColumn("permit_type", PR.trim_ws("permit_type"))
    # one permit type may hold a large share of all rows: quartiles come from
    # a sketch-bracketed band, never from a whole group in one task
    p = D.large_group_profile(raw, "valuation", ["permit_type"])
    groups = raw.select("permit_type").distinct()
    out = D.join_groups(groups, p, ["permit_type"], "left")
    return out.select("permit_type", F.coalesce("n", F.lit(0)).alias("n"), "min", "max", "q1", "median", "q3",
                      "mean", "sd")


def permit_feature_vectors(spark, folder):
    cleaned = permit_clean(spark, folder)
    idx = C.category_index(cleaned, MODEL_COLUMNS).collect()
    # the maps are bounded by the allow-lists and the top-zone cut
    maps = {}
    for r in idx:
        maps.setdefault(r["column_name"], []).extend([F.lit(r["value"]), F.lit(float(r["idx"]))])
    lookup = {c: F.create_map(*maps.get(c, [])) for c in MODEL_COLUMNS}
    feats = F.array(*[lookup[c][F.col(c)] for c in FEATURES])
    return cleaned.select("permit_nbr", feats.alias("features"), lookup[LABEL][F.col(LABEL)].alias("label"))


def sample_split(cleaned: DataFrame) -> DataFrame:
    """Half sample then 70/30 split, decided from each row's values and the seed."""
    key = cleaned.columns
    kept = PR.sample_rows(cleaned, SAMPLE_FRACTION, SEED, key)
    return PR.split_rows(kept, SPLIT_WEIGHTS, SEED, key, names=["train", "test"])


def permit_sample_split(spark, folder):
    return sample_split(permit_clean(spark, folder)).select("permit_nbr", "side")


def _encoded(spark, folder):
    """Cleaned permits with category indices, sample and split sides.

    The cleaned table feeds the indexer fit and the sample, so it is
    written once to the checkpoint folder rather than cleaned twice; that
    also cuts the lineage the iterative tree learner would otherwise carry.
    """
    checkpoint_root(spark)
    cleaned = permit_clean(spark, folder).checkpoint(eager=True)
    enc = C.encode_pipeline(FEATURES, LABEL).fit(cleaned)
    data = enc.transform(sample_split(cleaned))
    labels = enc.stages[0].labelsArray[-1]
    return data, labels


def _metrics_row(pred: DataFrame, labels) -> DataFrame:
    per = C.class_metrics(pred, [float(i) for i in range(len(labels))])
    return C.weighted_metrics(per)


def permit_plan_check_forest(spark, folder):
    data, labels = _encoded(spark, folder)
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    model = C.train_forest(train, seed=SEED)
    # every metric reads the same (label, prediction) pairs: score once
    checkpoint_root(spark)
    pred = C.predict(model, test).select("label", "prediction").checkpoint(eager=True)
    acc = C.accuracy(pred).select("accuracy")
    w = _metrics_row(pred, labels)
    counts = data.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                      F.count_if(F.col("side") == "test").alias("n_test"))
    return counts.crossJoin(acc).crossJoin(w)


def permit_bagged_trees(spark, folder):
    data, labels = _encoded(spark, folder)
    idx_cols = [f"{c}_idx" for c in FEATURES]
    data = C.strip_metadata(data.drop("features"), idx_cols)
    data = C.assemble_features(idx_cols).transform(data)
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    model = C.train_bagged_trees(train, seed=1234)
    # the per-tree columns are many large expressions: materialise the
    # votes once so the metric plans do not re-optimise them
    checkpoint_root(spark)
    pred = C.vote_predictions(model, test).select("label", "prediction").checkpoint(eager=True)
    classes = [float(i) for i in range(len(labels))]
    per = C.class_metrics(pred, classes)
    names = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(float(i)), F.lit(name))])
    long = per.select(names[F.col("label")].alias("label"), "precision", "recall", "f1").unpivot(
        ["label"], ["precision", "recall", "f1"], "metric", "value")
    weighted = C.weighted_metrics(per).unpivot([], ["weighted_precision", "weighted_recall", "weighted_f1"],
                                               "metric", "value").withColumn("label", F.lit(None).cast("string"))
    acc = C.accuracy(pred).select(F.lit("accuracy").alias("metric"), F.lit(None).cast("string").alias("label"),
                                  F.col("accuracy").alias("value"))
    cols = ["metric", "label", "value"]
    return acc.select(cols).unionByName(long.select(cols)).unionByName(weighted.select(cols))


def permit_forest_tuning(spark, folder):
    data, _ = _encoded(spark, folder)
    key = ["permit_nbr", *MODEL_COLUMNS, "status_date"]
    fold = F.floor(PR.row_hash_unit(SEED, "fold", key) * 5).alias("fold")
    train = data.where(F.col("side") == "train").select("features", "label", fold)
    return C.tune_forest(train, [5, 10, 15], [10, 50, 100], folds=5, seed=SEED, fold="fold", max_bins=100)


def permit_score_all(spark, folder):
    """Train on all cleaned permits, save the model, load it and score every usable permit.

    Permits without a valid category are scored too. Where no permit has
    one there is nothing to learn from, and no rows come back.
    """
    checkpoint_root(spark)
    rows = usable(permits(spark, folder)).select("permit_nbr", *MODEL_COLUMNS).checkpoint()
    train = categorised(rows)
    n = train.count()
    if n:
        model = C.two_class_pipeline(train, rows, FEATURES, LABEL, PERMIT_CATEGORIES, seed=SEED)
        path = C.save_model(model, run_folder(spark, "plan-review"))
        scored = C.predict(C.load_model(path), rows)
        p = vector_to_array("probability")[1]
    else:
        scored, p = rows.limit(0), F.lit(0.0)
    said = F.when(F.col("p_plan_check") > 0.5, PERMIT_CATEGORIES[1]).otherwise(PERMIT_CATEGORIES[0])
    return scored.select("permit_nbr", LABEL, p.alias("p_plan_check")).withColumn("prediction", said)


def permit_yearly_accuracy(spark, folder, split_day: str = "2020-01-01"):
    """Accuracy per later year of a model trained on permits issued before ``split_day``.

    Repeated permits count once. Beside it stands the accuracy of the
    commonest category per permit type among the training permits.
    """
    checkpoint_root(spark)
    rows = categorised(usable(permits(spark, folder))).where("issue_date IS NOT NULL")
    rows = rows.select("permit_nbr", "issue_date", *MODEL_COLUMNS).distinct().checkpoint()
    old = F.col("issue_date") < F.lit(split_day).cast("timestamp_ntz")
    train, later = rows.where(old), rows.where(~old)
    n = train.count()
    counts = train.groupBy("permit_type", LABEL).agg(F.count("*").alias("n"))
    # one row per permit type: bounded by the allow-list
    baseline = F.broadcast(majority(counts).withColumnRenamed("prediction", "common"))
    if n:
        model = C.two_class_pipeline(train, rows, FEATURES, LABEL, PERMIT_CATEGORIES, seed=SEED)
        later = C.predict(model, later)
    else:
        later = later.limit(0).withColumn("prediction", F.lit(0.0))
    said = F.when(F.col("prediction") == 1.0, PERMIT_CATEGORIES[1]).otherwise(PERMIT_CATEGORIES[0])
    common = F.coalesce("common", F.lit(PERMIT_CATEGORIES[0]))
    return later.join(baseline, "permit_type", "left").groupBy(F.year("issue_date").alias("year")).agg(
        F.lit(n).cast("long").alias("n_train"), F.count("*").alias("n"),
        F.avg((said == F.col(LABEL)).cast("double")).alias("accuracy"),
        F.avg((common == F.col(LABEL)).cast("double")).alias("baseline"))


def permit_feature_association(spark, folder):
    """How strongly each feature goes with plan review, repeated permits counted once."""
    rows = permit_clean(spark, folder).select("permit_nbr", *MODEL_COLUMNS).distinct()
    return C.association(rows, FEATURES, LABEL)


def majority(counts: DataFrame) -> DataFrame:
    """The commonest category of each permit type as its prediction (ties to 'No Plan Check')."""
    best = counts.groupBy("permit_type").agg(
        F.max(F.struct("n", (F.col(LABEL) == "No Plan Check").alias("_pref"), F.col(LABEL).alias("c")))
        .alias("_b"))
    return best.select("permit_type", F.col("_b.c").alias("prediction"))


def baseline_predictions(cleaned: DataFrame) -> DataFrame:
    """Per permit_type the majority category (ties to 'No Plan Check') as the prediction."""
    counts = cleaned.groupBy("permit_type", LABEL).agg(F.count("*").alias("n"))
    # one row per permit type: bounded by the allow-list
    return cleaned.join(F.broadcast(majority(counts)), "permit_type")


def permit_type_baseline_accuracy(spark, folder):
    pred = baseline_predictions(permit_clean(spark, folder))
    return C.accuracy(pred, LABEL, "prediction")


def permit_type_baseline_class_metrics(spark, folder):
    pred = baseline_predictions(permit_clean(spark, folder))
    return C.class_metrics(pred, list(PERMIT_CATEGORIES), LABEL, "prediction")


def permit_type_baseline_weighted_metrics(spark, folder):
    return C.weighted_metrics(permit_type_baseline_class_metrics(spark, folder))


_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

PERMIT_TOP_ZONES_SQL = f"""
WITH z AS (SELECT {_TRIM.format(c='zone')} AS zone FROM permits WHERE zone IS NOT NULL)
SELECT (row_number() OVER (ORDER BY count(*) DESC, zone))::INT AS rank, zone, count(*) AS n
FROM z GROUP BY zone ORDER BY count(*) DESC, zone LIMIT 100
"""

PERMIT_CLEAN_SQL = f"""
WITH t AS (
  SELECT permit_nbr, {", ".join(_TRIM.format(c=c) + " AS " + c for c in MODEL_COLUMNS)}, status_date
  FROM permits),
top AS (SELECT zone FROM ({PERMIT_TOP_ZONES_SQL}))
SELECT permit_nbr, permit_sub_type, zone, council_district, permit_type, initiating_office,
       permit_category, status_date
FROM t
WHERE permit_type IN ({", ".join("'" + v + "'" for v in PERMIT_TYPES)})
  AND council_district IN ({", ".join("'" + v + "'" for v in COUNCIL_DISTRICTS)})
  AND permit_sub_type IN ({", ".join("'" + v + "'" for v in PERMIT_SUB_TYPES)})
  AND initiating_office IN ({", ".join("'" + v + "'" for v in INITIATING_OFFICES)})
  AND permit_category IN ('No Plan Check', 'Plan Check')
  AND zone IN (SELECT zone FROM top)
"""

PERMIT_RETENTION_SQL = f"""
SELECT (SELECT count(*) FROM permits) AS n_raw, (SELECT count(*) FROM ({PERMIT_CLEAN_SQL})) AS n_clean,
       (SELECT count(*) FROM ({PERMIT_CLEAN_SQL}))::DOUBLE / nullif((SELECT count(*) FROM permits), 0) AS share
"""

PERMIT_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_TRIM.format(c=c)} AS value, count(*) AS n FROM permits GROUP BY 2"
    for c in MODEL_COLUMNS)

PERMIT_CATEGORY_INDEX_SQL = f"""
WITH c AS ({PERMIT_CLEAN_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM c" for c in MODEL_COLUMNS)}),
n AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, value, n,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INT AS idx FROM n
"""

PERMIT_DISTRICT_NUMBERS_SQL = f"""
SELECT permit_nbr, council_district,
  CASE WHEN regexp_matches({_TRIM.format(c='council_district')}, '^[+-]?[0-9]+$')
       THEN TRY_CAST({_TRIM.format(c='council_district')} AS INTEGER) END AS district_no
FROM permits
"""

PERMIT_VALUATION_PROFILE_SQL = f"""
WITH t AS (SELECT {_TRIM.format(c='permit_type')} AS permit_type,
                  CASE WHEN NOT isnan(valuation) THEN valuation END AS v FROM permits)
SELECT permit_type, count(v) AS n, min(v) AS min, max(v) AS max, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, avg(v) AS mean, stddev_samp(v) AS sd
FROM t GROUP BY permit_type
"""

_BASELINE = f"""
WITH c AS ({PERMIT_CLEAN_SQL}),
k AS (SELECT permit_type, permit_category, count(*) AS n FROM c GROUP BY ALL),
b AS (SELECT permit_type, arg_max(permit_category, (n, permit_category = 'No Plan Check', permit_category))
             AS prediction FROM k GROUP BY permit_type),
p AS (SELECT c.permit_category AS label, b.prediction FROM c JOIN b USING (permit_type))
"""

PERMIT_TYPE_BASELINE_ACCURACY_SQL = _BASELINE + """
SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS n_correct,
       (count(*) FILTER (WHERE label = prediction))::DOUBLE / nullif(count(*), 0) AS accuracy,
       100 * (count(*) FILTER (WHERE label = prediction))::DOUBLE / nullif(count(*), 0) AS accuracy_pct
FROM p
"""

PERMIT_TYPE_BASELINE_CLASS_METRICS_SQL = _BASELINE + """,
cls AS (SELECT * FROM (VALUES ('No Plan Check'), ('Plan Check')) v(label)),
m AS (SELECT cls.label,
             (SELECT count(*) FROM p WHERE p.label = cls.label AND p.prediction = cls.label) AS tp,
             (SELECT count(*) FROM p WHERE p.label = cls.label) AS n_true,
             (SELECT count(*) FROM p WHERE p.prediction = cls.label) AS n_pred FROM cls),
r AS (SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS precision,
                CASE WHEN n_true > 0 THEN tp / n_true ELSE 0 END AS recall FROM m)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
"""

PERMIT_TYPE_BASELINE_WEIGHTED_METRICS_SQL = f"""
WITH r AS ({PERMIT_TYPE_BASELINE_CLASS_METRICS_SQL})
SELECT sum(precision * n_true) / sum(n_true) AS weighted_precision,
       sum(recall * n_true) / sum(n_true) AS weighted_recall, sum(f1 * n_true) / sum(n_true) AS weighted_f1
FROM r
"""

PERMIT_FEATURE_VECTORS_SQL = f"""
WITH c AS ({PERMIT_CLEAN_SQL}),
i AS ({PERMIT_CATEGORY_INDEX_SQL})
SELECT c.permit_nbr,
       [{", ".join(f"(SELECT idx FROM i WHERE column_name = '{col}' AND value = c.{col})::DOUBLE" for col in FEATURES)}]
         AS features,
       (SELECT idx FROM i WHERE column_name = 'permit_category' AND value = c.permit_category)::DOUBLE AS label
FROM c
"""

PERMIT_FEATURE_ASSOCIATION_SQL = f"""
WITH d AS (SELECT DISTINCT permit_nbr, {", ".join(MODEL_COLUMNS)} FROM ({PERMIT_CLEAN_SQL})),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS x, permit_category AS y FROM d" for c in FEATURES)}),
o AS (SELECT feature, x, y, count(*) AS o FROM l GROUP BY ALL),
r AS (SELECT feature, x, count(*) AS nx FROM l GROUP BY ALL),
c AS (SELECT feature, y, count(*) AS ny FROM l GROUP BY ALL),
n AS (SELECT feature, count(*) AS n, count(DISTINCT x) AS n_values, count(DISTINCT y) AS k FROM l GROUP BY feature),
e AS (SELECT r.feature, r.x, c.y, nx * ny / n.n AS e FROM r JOIN c USING (feature) JOIN n USING (feature)),
s AS (SELECT feature, sum((coalesce(o, 0) - e) ** 2 / e) AS chi2 FROM e LEFT JOIN o USING (feature, x, y)
      GROUP BY feature)
SELECT feature, n, n_values, CASE WHEN n_values > 1 AND k > 1 THEN chi2 END AS chi2, (n_values - 1) * (k - 1) AS df,
       CASE WHEN n_values > 1 AND k > 1 THEN sqrt(chi2 / (n * least(n_values - 1, k - 1))) END AS cramers_v
FROM n JOIN s USING (feature)
"""
