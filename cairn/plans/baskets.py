"""Shop baskets: cleaning, frequent itemsets, closed sets, generators, hierarchy.

Every job starts from ``basket_sets`` (one cleaned set per non-null basket);
its row count N is the denominator of every support. Thresholds are exact
integer counts, ceiling(support * N).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import bitmaps, border
from cairn.operators import patterns as P
from cairn.session import checkpoint_root, read_table, run_folder

ITEM_SUPPORT = 0.01
CATEGORY_SUPPORT = 0.05
RULE_CONFIDENCE = 0.3
LATE_FROM = dt.datetime(2025, 1, 1)  # baskets loaded from this time on arrive late


def basket_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.baskets(read_table(spark, folder, "baskets"))


def basket_sets(spark, folder):
    return basket_table(spark, folder)


def _mine(spark, folder, support=ITEM_SUPPORT):
    tx = basket_table(spark, folder)
    n = tx.count()
    c = P.min_count_for(n, support)
    return tx, n, c, P.fp_growth(tx, c, n)


def basket_fp_growth(spark, folder):
    tx, n, c, fi = _mine(spark, folder)
    return P.report(fi, n)


def basket_apriori(spark, folder, max_len: int = 3):
    tx = basket_table(spark, folder)
    n = tx.count()
    return P.report(P.apriori(tx, P.min_count_for(n, ITEM_SUPPORT), max_len), n)


def basket_item_universe(spark, folder):
    return P.item_universe(basket_table(spark, folder))


def basket_item_matrix(spark, folder):
    """One boolean column per distinct item (sorted codes): does the basket hold it?

    The item list is collected to name the columns, so this suits catalogues
    of a few thousand items; the miners never need the matrix.
    """
    tx = basket_table(spark, folder)
    items = [r[0] for r in P.item_counts(tx).select("item").collect()]
    return P.item_matrix(tx, items)


def basket_itemset_support(spark, folder, top: int = 20):
    tx = basket_table(spark, folder)
    n = tx.count()
    top_items = (P.item_counts(tx).orderBy(F.desc("n_baskets"), "item").limit(top)
                 .select("item"))
    a = top_items.select(F.col("item").alias("a"))
    b = top_items.select(F.col("item").alias("b"))
    pairs = a.crossJoin(b).where(F.col("a") < F.col("b")).select(F.array("a", "b").alias("items"))
    sup = P.itemset_support(tx, pairs)
    return sup.select(P.item_key(F.col("items")).alias("items"), "freq",
                      (F.col("freq") / F.lit(float(n))).alias("support"))


def basket_ranked_items(spark, folder):
    tx = basket_table(spark, folder)
    return P.rank_basket_items(tx, P.min_count_for(tx.count(), ITEM_SUPPORT))


def basket_taxonomy_expand(spark, folder):
    return P.expand_taxonomy(basket_table(spark, folder), read_table(spark, folder, "item_tree"))


def category_itemsets(spark, folder, support=CATEGORY_SUPPORT):
    return P.category_itemsets(basket_table(spark, folder), read_table(spark, folder, "item_tree"), support)


def basket_category_itemsets(spark, folder):
    return category_itemsets(spark, folder)


def basket_tidsets(spark, folder, max_len: int = 5):
    tx, n, c, fi = _mine(spark, folder)
    rows = bitmaps.tidsets(tx, fi.where(F.size("items") <= max_len))
    return rows.select(P.item_key(F.col("items")).alias("items"), "tid")


def baskets_from_tidsets(spark, folder):
    tx = basket_table(spark, folder)
    counts = P.item_counts(tx).where(F.col("n_baskets") >= P.min_count_for(tx.count(), ITEM_SUPPORT))
    return bitmaps.baskets_from_tidsets(bitmaps.tidsets(tx, counts.select(F.array("item").alias("items"))))


def basket_closed_itemsets(spark, folder):
    tx = basket_table(spark, folder)
    n = tx.count()
    return P.report(P.mine_closed(tx, P.min_count_for(n, ITEM_SUPPORT), n), n)


def basket_minimal_generators(spark, folder):
    tx = basket_table(spark, folder)
    g = P.mine_generators(tx, P.min_count_for(tx.count(), ITEM_SUPPORT))
    return g.select(P.item_key(F.col("items")).alias("items"), F.size("items").cast("int").alias("size"),
                    "freq", P.item_key(F.col("closure")).alias("closure"))


def basket_itemset_order(spark, folder):
    tx, n, c, fi = _mine(spark, folder)
    # array comparison is element by element in binary order, shorter prefix first
    ranked = P.sort_itemsets(fi, "pos")
    return ranked.select("pos", P.item_key(F.col("items")).alias("items"),
                         F.size("items").cast("int").alias("size"), "freq")


def basket_itemset_report(spark, folder):
    """Items at 1% by FP-growth, checked against the level-wise miner, plus categories at 5%."""
    tx, n, c, fi = _mine(spark, folder)
    lw = P.apriori(tx, c)
    diff = (fi.join(lw.withColumnRenamed("freq", "lw_freq"), "items", "full_outer")
            .where(F.col("freq").isNull() | F.col("lw_freq").isNull() | (F.col("freq") != F.col("lw_freq"))))
    bad = diff.count()
    if bad:
        raise RuntimeError(f"level-wise and FP-growth itemsets differ in {bad} rows")
    items = P.report(fi, n).withColumn("kind", F.lit("item"))
    cats = category_itemsets(spark, folder).withColumn("kind", F.lit("category"))
    cols = ["kind", "items", "size", "freq", "support"]
    return items.select(*cols).unionByName(cats.select(*cols))


def _on_time(spark, folder):
    """Cleaned baskets with a flag for late arrival, in one pass over the table."""
    raw = read_table(spark, folder, "baskets")
    return raw.where(F.col("items").isNotNull()).select(
        "tid", P.clean_items(F.col("items")).alias("items"),
        (F.col("loaded_at") >= F.lit(LATE_FROM)).alias("late"))


def baskets_late_remine(spark, folder, counts: str | None = None):
    """Frequent itemsets before and after the late baskets, at the on-time threshold.

    The on-time counts are written to the new folder ``counts`` (default: one
    for this run), from which ``border.add_baskets`` can also take up later
    arrivals. Late baskets are counted alone, and on-time ones are read again
    only if an itemset becomes frequent.
    """
    tagged = _on_time(spark, folder)
    base = tagged.where(~F.col("late")).select("tid", "items")
    late = tagged.where(F.col("late")).select("tid", "items")
    c, path = P.min_count_for(base.count(), ITEM_SUPPORT), counts or run_folder(spark, "itemsets")
    border.count_with_border(base, c).write.parquet(path)
    known = spark.read.parquet(path)
    before = known.where(F.col("freq") >= c).withColumnRenamed("freq", "freq_base")
    after = border.add_baskets(known, base, late, c).where(F.col("freq") >= c).withColumnRenamed("freq", "freq_all")
    return before.join(after, "items", "full_outer").select(P.item_key(F.col("items")).alias("items"), "freq_base", "freq_all")


def closed_generators_report(spark, folder, generators: str | None = None):
    """Closed itemsets before and after late baskets, at the on-time threshold.

    The minimal generators of all baskets, with their closures, are written
    to the new folder ``generators`` (default: one for this run).

    Mines all baskets at c = ceiling(0.01 N_on_time) and takes the on-time
    frequencies of those itemsets from bitmaps of the on-time baskets (every
    itemset frequent on time is frequent overall, since counts only grow).
    Closedness is tested against one-item extensions in each population.
    """
    tagged = _on_time(spark, folder)
    base = tagged.where(~F.col("late"))
    c = P.min_count_for(base.count(), ITEM_SUPPORT)
    all_tx = tagged.select("tid", "items")
    fa = P.fp_growth(all_tx, c)
    P.minimal_generators(fa).write.parquet(generators or run_folder(spark, "generators"))
    index = bitmaps.item_bitmaps(base.select("tid", "items"))
    fb = bitmaps.itemset_sizes(bitmaps.intersect(index, fa)).where(F.col("freq") >= c)
    closed_all = P.closed_itemsets(fa).select("items", F.lit(True).alias("closed_all"))
    closed_base = P.closed_itemsets(fb).select("items", F.lit(True).alias("closed_base"))
    out = (closed_all.join(fa.withColumnRenamed("freq", "freq_all"), "items")
           .join(fb.withColumnRenamed("freq", "freq_base"), "items", "left")
           .join(closed_base, "items", "left"))
    return out.select(P.item_key(F.col("items")).alias("items"), "freq_base",
                      F.coalesce("closed_base", F.lit(False)).alias("closed_base"),
                      "freq_all", F.coalesce("closed_all", F.lit(False)).alias("closed_all"))


def chain_rules(spark, folder) -> tuple[DataFrame, DataFrame]:
    """Cleaned baskets of all stores and the stored rules between their items."""
    tx = P.baskets(read_table(spark, folder, "chain_baskets"))
    n = tx.count()
    itemsets = P.fp_growth(tx, P.min_count_for(n, ITEM_SUPPORT), n)
    checkpoint_root(spark)
    return tx, P.association_rules(itemsets, n, RULE_CONFIDENCE).checkpoint()


def basket_association_rules(spark, folder):
    """Who buys these items also buys that one, with confidence and lift."""
    _tx, rules = chain_rules(spark, folder)
    return rules.withColumn("antecedent", P.item_key(F.col("antecedent")))


def basket_recommendations(spark, folder):
    """Up to three missing items for every basket, from the rules of the whole chain."""
    return P.suggest_items(*chain_rules(spark, folder))


def basket_store_itemsets(spark, folder):
    """Itemsets that are frequent among a store's own baskets (at least ten of them)."""
    raw = read_table(spark, folder, "chain_baskets").where(F.col("items").isNotNull())
    tx = raw.select("store_id", P.clean_items(F.col("items")).alias("items"))
    return P.grouped_itemsets(tx, "store_id", ITEM_SUPPORT, 10).withColumn("items", P.item_key(F.col("items")))


BASKET_SETS_SQL = """
SELECT tid, list_sort(list_distinct(list_filter(
         list_transform(items, lambda x: upper(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
         lambda x: x IS NOT NULL AND x <> ''))) AS items
FROM baskets WHERE items IS NOT NULL
"""

BASKET_ITEM_UNIVERSE_SQL = f"""
WITH b AS ({BASKET_SETS_SQL}),
c AS (SELECT unnest(items) AS item, tid FROM b),
n AS (SELECT item, count(*) AS n_baskets FROM c GROUP BY item)
SELECT item, n_baskets, (SELECT count(*) FROM n) AS m FROM n
"""

BASKET_RANKED_ITEMS_SQL = f"""
WITH b AS ({BASKET_SETS_SQL}),
th AS (SELECT ceil(0.01 * count(*))::BIGINT AS c FROM b),
e AS (SELECT tid, unnest(items) AS item FROM b),
f AS (SELECT item, count(*) AS n FROM e GROUP BY item HAVING count(*) >= (SELECT c FROM th)),
r AS (SELECT item, row_number() OVER (ORDER BY n DESC, item) AS rk FROM f)
SELECT tid, list(item ORDER BY rk) AS items FROM e JOIN r USING (item) GROUP BY tid
"""

BASKET_ITEMSET_SUPPORT_SQL = f"""
WITH b AS ({BASKET_SETS_SQL}),
e AS (SELECT tid, unnest(items) AS item FROM b),
t AS (SELECT item FROM e GROUP BY item ORDER BY count(*) DESC, item LIMIT 20),
p AS (SELECT x.item AS a, y.item AS b FROM t x JOIN t y ON x.item < y.item),
h AS (SELECT p.a, p.b, count(*) AS freq FROM p JOIN e ea ON ea.item = p.a
      JOIN e eb ON eb.item = p.b AND eb.tid = ea.tid GROUP BY p.a, p.b)
SELECT p.a || ',' || p.b AS items, coalesce(h.freq, 0) AS freq,
       coalesce(h.freq, 0) / (SELECT count(*) FROM b)::DOUBLE AS support
FROM p LEFT JOIN h USING (a, b)
"""

BASKET_TAXONOMY_EXPAND_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT parent, child FROM item_tree),
anc(node, ancestor) AS (
  SELECT child, parent FROM e
  UNION
  SELECT anc.node, e.parent FROM anc JOIN e ON e.child = anc.ancestor),
b AS ({BASKET_SETS_SQL}),
x AS (SELECT tid, unnest(items) AS node FROM b),
c AS (SELECT x.tid, list_sort(list_distinct(list(anc.ancestor))) AS cats FROM x JOIN anc USING (node) GROUP BY x.tid)
SELECT b.tid, coalesce(c.cats, []::VARCHAR[]) AS categories,
       list_sort(list_distinct(list_concat(b.items, coalesce(c.cats, []::VARCHAR[])))) AS items_and_categories
FROM b LEFT JOIN c USING (tid)
"""

BASKETS_FROM_TIDSETS_SQL = f"""
WITH b AS ({BASKET_SETS_SQL}),
th AS (SELECT ceil(0.01 * count(*))::BIGINT AS c FROM b),
e AS (SELECT tid, unnest(items) AS item FROM b),
f AS (SELECT item FROM e GROUP BY item HAVING count(*) >= (SELECT c FROM th))
SELECT tid, list_sort(list(item)) AS items FROM e JOIN f USING (item) GROUP BY tid
"""
