"""Shared steps of the corpus operators: stored tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import checkpoint_root, ship_package


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it from there.

    Later steps start from these files, so a lost executor costs no earlier
    work and an expensive step read twice runs once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def ready(df: DataFrame) -> DataFrame:
    """Let executors import this package before ``df`` runs Python there."""
    ship_package(df.sparkSession)
    return df


def bounded_sample(df: DataFrame, most: int, *key: str) -> DataFrame:
    """At most ``most`` rows of ``df``, the same for the same rows: those whose ``key`` hashes low enough.

    Rows are counted first, so every task sends only its part of the sample
    to the Spark driver, however many tasks there are.
    """
    count = df.count()
    if count <= most:
        return df
    share = (most - 4 * most ** 0.5) / count
    return df.where(F.pmod(F.xxhash64(*key), F.lit(1 << 40)) < int(share * (1 << 40))).limit(most)


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has two id columns ``a`` and ``b``; the result has one row
    (``node``, ``component``) for every linked id, the component being its
    smallest id. Alternates the large-star and small-star steps until the
    edges stand still: the number of steps grows with the logarithm of the
    longest chain, and a node with very many links is never gathered in one
    place, since its neighbours only need its smallest one (a pre-aggregated
    minimum joined back).
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            break
        before = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").where("v != m").select("v", "m").distinct()
        small = large.groupBy("v").agg(F.min("m").alias("low"))
        step = large.join(small, "v").select(F.explode(F.array(
            F.struct(F.col("m").alias("hi"), F.col("low").alias("lo")),
            F.struct(F.col("v").alias("hi"), F.col("low").alias("lo")))).alias("e"))
        edges = stored(step.select("e.hi", "e.lo").where("hi != lo").distinct())
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
