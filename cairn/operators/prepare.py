"""Projections, filters, reshaping, sampling, row numbering and small joins.

These are thin, declarative DataFrame compositions; Catalyst pushes their
filters and projections into the scan. The two that need care at scale are
``number_rows`` (a global order without a single-partition window) and the
seeded, layout-independent ``sample_rows`` / ``split_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import checkpoint_root

_ID_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    out = df.select(*keep) if keep else df
    out = out.drop(*drop) if drop else out
    return out.withColumnsRenamed(dict(rename)) if rename else out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; text that does not parse becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def trim_ws(c) -> Column:
    """Strip leading and trailing white space (any kind, not only blanks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def keep_values(df: DataFrame, allowed: Mapping[str, Sequence]) -> DataFrame:
    """Rows whose columns all hold an allowed value; NULL never passes."""
    cond = F.lit(True)
    for c, values in allowed.items():
        cond = cond & F.col(c).isin(list(values)) & F.col(c).isNotNull()
    return df.where(cond)


def number_rows(df: DataFrame, order_by: Sequence, name: str = "pos") -> DataFrame:
    """Position (from 1) of every row in a global sort order, computed in parallel.

    The sort range-partitions the data; each row takes its partition's
    offset (a running count over the few partition sizes) plus its place
    inside the partition. The sorted table is checkpointed so the ids are
    stable. Ties in ``order_by`` are numbered in an arbitrary order.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ids = ids.checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), _ID_BITS)
    sizes = ids.groupBy(part.alias("_part")).agg(F.count("*").alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).select("_part", "_off")
    local = F.col("_id") - F.shiftleft(F.col("_part"), _ID_BITS)
    out = ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_id", "_part", "_off")


def slice_rows(df: DataFrame, order_by: Sequence, first: int, last: int, by=(), name: str = "pos") -> DataFrame:
    """Rows at 1-based positions first..last (inclusive) of each group's order.

    Groups are ranked with a window, which sorts one group in one task; for a
    single global order use ``number_rows``.
    """
    keys = list(by)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn(name, F.row_number().over(w))
    else:
        ranked = number_rows(df, order, name)
    return ranked.where(F.col(name).between(first, last))


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "group",
            value: str = "value") -> DataFrame:
    """Stack wide columns into (ids..., group, value)."""
    return df.unpivot(list(ids), list(values), variable, value)


def to_wide(df: DataFrame, key: Sequence[str], column: str, value: str, levels: Sequence,
            names: Sequence[str] | None = None) -> DataFrame:
    """One column per level of ``column`` (explicit levels, so no extra pass to find them)."""
    names = list(names) if names else [str(v) for v in levels]
    aggs = [F.max(F.when(F.col(column) == F.lit(v), F.col(value))).alias(n) for v, n in zip(levels, names)]
    return df.groupBy(*key).agg(*aggs)


def row_hash_unit(seed: int, salt: str, cols: Sequence) -> Column:
    """A uniform number in [0, 1) from the row's values, the seed and a salt.

    It depends only on the values, so the same rows are picked however the
    input is partitioned or ordered; identical rows get the same number.
    """
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    h = F.xxhash64(*parts)
    return F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement; with ``key`` it is layout independent."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(row_hash_unit(seed, "sample", key) < fraction)


def split_rows(df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str] | None = None,
               names: Sequence[str] | None = None, column: str = "side") -> DataFrame:
    """Label each row with one side of a disjoint, exhaustive random split."""
    total = float(sum(weights))
    names = list(names) if names else [str(i) for i in range(len(weights))]
    if key is None:
        u = F.rand(seed)
    else:
        u = row_hash_unit(seed, "split", key)
    side = F.lit(names[-1])
    acc = 0.0
    cuts = []
    for w in weights[:-1]:
        acc += w / total
        cuts.append(acc)
    for cut, n in reversed(list(zip(cuts, names[:-1]))):
        side = F.when(u < cut, F.lit(n)).otherwise(side)
    return df.withColumn(column, side)


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence, right_order: Sequence) -> DataFrame:
    """Inner join of two tables on their positions in the given orders."""
    a = number_rows(left, left_order, "_row")
    b = number_rows(right, right_order, "_row")
    return a.join(b, "_row").drop("_row")


def value_counts(df: DataFrame, cols: Sequence[str], transform=None) -> DataFrame:
    """Rows per value of each column, NULL counted as its own value: (column_name, value, n)."""
    exprs = [(transform(F.col(c)) if transform else F.col(c)).cast("string").alias(c) for c in cols]
    long = df.select(*exprs).unpivot([], list(cols), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def retention(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Row counts before and after a cleaning step and the share kept."""
    a = raw.agg(F.count("*").alias("n_raw"))
    b = kept.agg(F.count("*").alias("n_clean"))
    return a.crossJoin(b).withColumn("share", F.try_divide(F.col("n_clean").cast("double"), F.col("n_raw")))


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-NULL values (ties by value ascending): (rank, value, n)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    top = counts.orderBy(F.desc("n"), F.col(col)).limit(k)
    w = Window.orderBy(F.desc("n"), F.col(col))
    # at most k rows reach this window
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", col, "n")


def keep_top_values(df: DataFrame, col: str, k: int, ranked_on: DataFrame | None = None) -> DataFrame:
    """Rows whose value is among the k most frequent of ``ranked_on`` (default: df itself).

    The top list has at most k rows, so it is broadcast to a semi-join.
    """
    top = top_values(ranked_on if ranked_on is not None else df, col, k).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


def align_series(frames: Mapping[str, DataFrame], key: str, value: str) -> DataFrame:
    """Several series side by side on their common keys (inner equi-joins)."""
    out = None
    for name, f in frames.items():
        part = f.select(key, F.col(value).alias(name))
        out = part if out is None else out.join(part, key)
    return out


def center(df: DataFrame, features: str, by=(), out: str = "centered") -> DataFrame:
    """Array column minus its group's element-wise mean (arrays of equal length)."""
    keys = list(by)
    d = df.select("*", F.posexplode(features).alias("_i", "_v"))
    means = d.groupBy(*keys, "_i").agg(F.avg("_v").alias("_m"))
    vec = means.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_m"))).alias("_mv"))
    from cairn.operators.describe import join_groups
    j = join_groups(df, vec, keys)
    return j.withColumn(out, F.zip_with(features, F.col("_mv"), lambda x, m: x - m["_m"])).drop("_mv")


def preview(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    return df.orderBy(*order_by).limit(n)
