"""DNA reads: base sets and ordered base patterns.

Reads are cleaned to upper-case A, C, G and T only; null reads are dropped
and every remaining read counts in N, even when nothing is left of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import patterns as P
from cairn.session import read_table

SET_SUPPORT = 0.5
PATTERN_SUPPORT = 0.3
MAX_PATTERN = 10


def clean_reads(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "dna_reads")
    return raw.where(F.col("seq").isNotNull()).select(
        "read_id", F.regexp_replace(F.upper("seq"), "[^ACGT]", "").alias("bases"))


def read_symbol_sets(spark, folder):
    reads = clean_reads(spark, folder)
    n = reads.count()
    fi = P.frequent_symbol_sets(reads, "bases", P.min_count_for(n, SET_SUPPORT))
    return fi.select(F.array_join("items", "").alias("items"), F.size("items").cast("int").alias("size"),
                     "freq", (F.col("freq") / F.lit(float(n))).alias("support"))


def read_sequential_patterns(spark, folder):
    reads = clean_reads(spark, folder)
    seqs = reads.select(F.transform(F.filter(F.split("bases", ""), lambda c: c != ""),
                                    lambda c: F.array(c)).alias("sequence"))
    n = seqs.count()
    pats = P.sequential_patterns(seqs, P.min_count_for(n, PATTERN_SUPPORT), MAX_PATTERN, n)
    pattern = F.array_join(F.flatten("sequence"), "")
    return pats.select(pattern.alias("pattern"), F.size("sequence").cast("int").alias("length"),
                       F.col("freq").cast("long").alias("freq"),
                       (F.col("freq") / F.lit(float(n))).alias("support"))


READ_SYMBOL_SETS_SQL = """
WITH r AS (SELECT read_id, regexp_replace(upper(seq), '[^ACGT]', '', 'g') AS b FROM dna_reads
           WHERE seq IS NOT NULL),
s AS (SELECT read_id, contains(b, 'A') AS a, contains(b, 'C') AS c, contains(b, 'G') AS g,
             contains(b, 'T') AS t FROM r),
sets AS (SELECT * FROM (VALUES ('A'), ('C'), ('G'), ('T'), ('AC'), ('AG'), ('AT'), ('CG'), ('CT'),
                               ('GT'), ('ACG'), ('ACT'), ('AGT'), ('CGT'), ('ACGT')) v(items)),
n AS (SELECT count(*) AS n FROM s),
f AS (SELECT items, (SELECT count(*) FROM s WHERE (NOT contains(items, 'A') OR a)
                       AND (NOT contains(items, 'C') OR c) AND (NOT contains(items, 'G') OR g)
                       AND (NOT contains(items, 'T') OR t)) AS freq FROM sets)
SELECT items, length(items)::INT AS size, freq, freq / (SELECT n FROM n)::DOUBLE AS support
FROM f WHERE freq >= (SELECT ceil(0.5 * n) FROM n)
"""
