"""Find licence notices in texts by diagonal voting over word pairs.

Every pair of neighbouring words in a text is joined to the places where the
same pair stands in a template. A match votes for a diagonal: the place in the
text minus the place in the template. Whole copies of a template put all their
votes on one diagonal, edited ones on neighbouring diagonals, which are merged.
A merged span counts when it covers enough of the template within its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word, with the label each gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices that may be slightly changed, with the label each gives.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "dedicated to the public domain": "public-domain",
}
COVERED = 0.8  # least share of a notice's word pairs
SHIFT = 3      # words by which neighbouring diagonals may differ
MASK = 62      # word pairs of a template that one number keeps as bits


def template_pairs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of a template; the table is as small as the templates."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            words = text.split()
            if len(words) < 2:
                raise ValueError(f"a template has at least two words: {text!r}")
            rows += [(f"{text}|{label}", label, exact, len(words) - 1, k, a, b)
                     for k, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, pairs int, place int, "
                                        "first string, second string")
    return table.withColumn("hash", F.xxhash64("first", "second"))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Licence labels of every row, with the places of the exact phrases.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Returns doc_id, n_words, n_base (places of the phrases), first_word
    and last_word (smallest and largest start of a phrase, else null),
    base_labels and labels (sorted, comma-joined; the latter with the
    notices) and score (best coverage of any template, 0 to 1). Null and
    empty texts give zeros and empty labels; rows that repeat an id, or have
    none, are scanned one by one. Only matches leave the scan, never texts.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), SEPARATORS), "")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), words.alias("w"))
    pairs = texts.select(
        "doc_id", "row", F.size("w").cast("long").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("b")))
        .alias("at", "pair"))
    pairs = pairs.select("doc_id", "row", "n_words", "at", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    known = template_pairs(docs.sparkSession, phrases, notices)
    longest = max((len(text.split()) for text in (*phrases, *notices)), default=0)
    masks = [f"seen{k}" for k in range(longest // MASK + 1)]
    same = (F.xxhash64("a", "b") == known["hash"]) & (F.col("a") == known["first"]) & (F.col("b") == known["second"])
    hits = pairs.join(F.broadcast(known), same, "left").where("template IS NOT NULL OR coalesce(at, 0) = 0")
    diagonals = hits.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs",
                             (F.col("at") - F.col("place")).alias("diagonal")).agg(
        *[F.expr(f"bit_or(if(place div {MASK} = {k}, shiftleft(1L, place % {MASK}), 0L))").alias(mask)
          for k, mask in enumerate(masks)],
        F.min("at").alias("low"), F.max("at").alias("high"))
    order = W.partitionBy("row", "template").orderBy("diagonal")
    new = (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT) | F.col("exact")
    runs = diagonals.withColumn("run", F.sum(F.coalesce(new, F.lit(True)).cast("int")).over(order))
    spans = runs.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "run").agg(
        F.expr(" + ".join(f"bit_count(bit_or({mask}))" for mask in masks)).alias("seen"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.min("diagonal").alias("start"))
    share = F.col("seen") / F.col("pairs")
    fits = F.when(F.col("exact"), F.col("seen") == F.col("pairs")).otherwise(
        (share >= COVERED) & (F.col("high") - F.col("low") < F.col("pairs") + SHIFT))
    found = spans.withColumns({"share": F.when(fits, share), "base": fits & F.col("exact")})

    def labels(which):
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("share").isNotNull()).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")
