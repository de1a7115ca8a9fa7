"""Exact deduplication of texts by content hash with a byte comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per distinct normalised text: digest, text_sha256, keep_id, group_size.

    Rows are grouped by a 128-bit content hash; inside a hash the grouping
    compares the texts byte by byte, so texts whose hashes collide stay
    apart. Copies collapse before the shuffle, and a text copied very often
    reaches the reducers as one row per map task.
    """
    body = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    return (body.withColumn("digest", content_hash(F.col("body"))).groupBy("digest", "body")
            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row, the document that stays for its text.

    Returns doc_id, keep_id (smallest id with an equal normalised text),
    group_size, kept and text_sha256, one row per input row. Null texts
    count as empty, and empty texts are copies of one another. Rows without
    an id count in the group; they stay only if no row of it has an id. Rows
    that repeat an id and a text carry the same answer. Other columns of
    ``docs`` are not read.
    """
    classes = text_classes(docs, id_col, text_col, content_hash)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    return rows.join(classes.drop("digest"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for every distinct text."""
    keep = text_classes(docs, id_col, text_col).select(F.col("text_sha256").alias("_sha"), F.col("keep_id").alias("_id"))
    rows = docs.withColumns({"_sha": F.sha2(normalised(F.col(text_col)), 256), "_id": F.col(id_col)})
    same = (rows["_sha"] == keep["_sha"]) & rows["_id"].eqNullSafe(keep["_id"])
    return rows.join(keep, same, "left_semi").dropDuplicates(["_sha", "_id"]).drop("_sha", "_id")
