"""Mix sources to target weights through a domain, language and source tree."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cairn.llm.common import stored

RANGE = 1 << 40       # values of the seeded order
PER_SLICE = 100_000   # documents of a leaf ordered together in one task, about
SMALL = 100_000       # leaves that every executor may hold; more are joined by shuffle


def _weight(level: int, names: list[str], weights: Mapping[tuple, float]) -> Column:
    """The weight of a row's child at ``level`` of the tree, from the longest matching rule."""
    weight = F.lit(1.0)
    for path, share in sorted(weights.items(), key=lambda r: r[0][-1] is not None):
        if len(path) == level + 1:
            same = [F.lit(v is None) | (F.col(n) == F.lit(v)) for n, v in zip(names, path)]
            weight = F.when(reduce(and_, same), F.lit(float(share))).otherwise(weight)
    return weight


def budgets(leaves: DataFrame, total: float, weights: Mapping[tuple, float]) -> DataFrame:
    """Token budget of each leaf: adds ``budget`` to rows of _domain, _lang, _source and room.

    ``room`` is the most that a leaf can give. ``weights`` maps a path of the
    tree, such as ("web", "en"), to its share among its siblings; None as the
    last part stands for all siblings not named, and what no rule covers
    weighs 1. What a child cannot fill goes to its siblings, and only what
    all of them cannot fill goes up to the parent's siblings.

    Siblings are filled in the order of room for their weight, so one pass of
    window sums tells which are full and what level the others reach.
    """
    names = ["_domain", "_lang", "_source"]
    weighed = leaves.withColumns({f"_w{k}": _weight(k, names, weights) for k in range(3)})
    weighed = weighed.withColumn("_open", F.when(F.least("_w0", "_w1", "_w2") > 0, F.col("room")).otherwise(0.0))
    given = weighed.agg(F.least(F.lit(float(total)), F.coalesce(F.sum("_open"), F.lit(0.0))).alias("budget"))
    for k in range(3):
        above, own = names[:k], names[:k + 1]
        rooms = weighed.groupBy(*own).agg(F.sum("_open").alias("r"), F.max(f"_w{k}").alias("w")).where("w > 0")
        rows = rooms.join(given, above) if above else rooms.crossJoin(given)
        family, rank = W.partitionBy(*above), W.partitionBy(*above).orderBy(F.col("r") / F.col("w"), own[-1])
        rows = rows.withColumns({"r0": F.sum("r").over(rank) - F.col("r"), "w0": F.sum("w").over(rank) - F.col("w"),
                                 "ws": F.sum("w").over(family)})
        rows = rows.withColumn("full", F.col("r") * (F.col("ws") - F.col("w0")) <= F.col("w") * (F.col("budget") - F.col("r0")))
        left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("r")).otherwise(0.0)).over(family)
        open_ = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("w"))).over(family)
        given = rows.select(*own, F.when(F.col("full"), F.col("r")).otherwise(F.col("w") * left / open_).alias("budget"))
    return leaves.join(given, names, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix(docs: DataFrame, weights: Mapping[tuple, float], total_share: float, domain: Column | None = None,
        max_epochs: int = 1, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Choose documents so that tokens follow the target weights.

    ``total_share`` is the wanted amount as a share of all tokens (runs of
    non-space characters). Each leaf of the tree lists its documents in a
    seeded order, a new one for each epoch, and gives the longest prefix that
    fits its budget; a leaf may be read up to ``max_epochs`` times. Returns
    the chosen rows of ``docs`` with all their columns and ``_epoch`` (from
    0) and ``_tokens``. Null languages, sources and domains form leaves of
    their own. Rows that repeat an id share their place in the order.

    Sources are counted and given their budgets in Spark: two totals reach
    its driver, whatever the number of documents and sources.
    """
    order = [F.pmod(F.xxhash64(F.lit(seed), F.lit(e), F.col(id_col)), F.lit(RANGE)) for e in range(max_epochs)]
    names = ["_domain", "_lang", "_source"]
    place = dict(zip(names, (domain if domain is not None else F.lit("all"), F.col(lang_col), F.col(source_col))))
    rows = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("(none)")) for n, c in place.items()}).withColumn(
        "_tokens", F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long"))
    narrow = stored(rows.select(*names, "_tokens", F.array(*order).alias("_at")))
    sizes = stored(narrow.groupBy(*names).agg(F.sum("_tokens").alias("_all"), F.count("*").alias("_count")).withColumn(
        "room", F.col("_all") * F.lit(float(max_epochs))))
    number, tokens = sizes.agg(F.count("*"), F.coalesce(F.sum("_all"), F.lit(0))).first()
    whole = F.least(F.lit(max_epochs), F.when(F.col("_all") > 0, F.floor(F.col("budget") / F.col("_all") + 1e-9)).otherwise(1))
    rest = F.when(F.col("_whole") < max_epochs, F.floor(F.col("budget") - F.col("_whole") * F.col("_all"))).otherwise(0)
    leaves = stored(budgets(sizes, total_share * tokens, weights).withColumn("_whole", whole.cast("int")).select(
        *names, "_whole", F.greatest(rest, F.lit(0)).cast("long").alias("_rest"),
        (F.floor(F.lit(RANGE) / (F.floor(F.col("_count") / PER_SLICE) + 1)) + 1).alias("_width")))
    small = F.broadcast if number <= SMALL else (lambda table: table)

    # The last, partial epoch ends at a cut in its order: find the slice that holds it, then the document.
    last = narrow.join(small(leaves), names).where("_rest > 0").select(
        *names, "_tokens", "_rest", "_width", F.expr("_at[_whole]").alias("_key")).withColumn(
        "_slice", F.floor(F.col("_key") / F.col("_width")))
    slices = last.groupBy(*names, "_slice").agg(F.sum("_tokens").alias("_sum"))
    upto = F.sum("_sum").over(W.partitionBy(*names).orderBy("_slice"))
    edges = slices.select(*names, "_slice", (upto - F.col("_sum")).alias("_before"), upto.alias("_upto"))
    inside = last.join(edges, [*names, "_slice"]).where("_before <= _rest AND _upto > _rest").groupBy(
        *names, "_slice", "_key", "_rest", "_before").agg(F.sum("_tokens").alias("_tokens"))
    running = F.col("_before") + F.sum("_tokens").over(W.partitionBy(*names, "_slice").orderBy("_key"))
    cuts = inside.withColumn("_over", running > F.col("_rest")).where("_over").groupBy(*names).agg(
        F.min("_key").alias("_cut"))
    chosen = leaves.join(cuts, names, "left").select(
        *names, "_whole", F.when(F.col("_rest") > 0, F.coalesce("_cut", F.lit(RANGE))).otherwise(0).alias("_cut"))
    partial = F.coalesce(F.get(F.array(*order), F.col("_whole")) < F.col("_cut"), F.lit(False)).cast("int")
    times = F.col("_whole") + partial
    return rows.join(small(chosen), names).where(times > 0).withColumn(
        "_epoch", F.explode(F.sequence(F.lit(0), times - 1))).drop("_whole", "_cut")
