"""Turn raw documents into packed training sequences.

``run`` applies the stages of ``STAGES`` in order. Each is a function of the
session, the documents that the stage before kept, and the folder of tables;
its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import exact, jobs, packing, quality, simhash
from cairn.llm.tokens import read_vocabulary
from cairn.session import read_table, run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality model rejects."""
    scores = quality.quality_scores(docs, read_table(spark, sf_dir, "labels"))
    bad = scores.where("predicted = 0").select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, docs["doc_id"] == bad["_bad"], "left_anti")


def drop_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents towards the target weights, each at most once, up to 80% of the tokens."""
    return jobs.mixture(docs, 0.8, 1).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact),
    ("near dedup", drop_near),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
