"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    alignment, exact, licenses, mixing, packing, pii, quality, search, simhash, substrings, tokenfile, vectors, webtext)
from cairn.llm.tokens import read_model, read_vocabulary
from cairn.session import read_table, run_folder

#: Share of each language in the mixed corpus; others count as much as Spanish.
LANGUAGES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
#: Feeds taken in bulk, without a choice of documents.
BULK = ("src0",)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.simhash_duplicates(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of the id, never used for training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    scores = quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                    train=~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a block file and read the file back."""
    path = run_folder(spark, "tokens")
    tokenfile.write_token_file(read_table(spark, folder, "documents"), path, read_vocabulary("word_bpe_49k.json"), end_id=1)
    return tokenfile.read_token_file(spark, path)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and classes of all embeddings."""
    return vectors.vector_duplicates(read_table(spark, folder, "embeddings"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict matches, and all spans."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in pii.KINDS])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(pii.KINDS[:4])]
    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json"))


def mixture(docs: DataFrame, total_share: float, max_epochs: int, bulk: Sequence[str] = BULK) -> DataFrame:
    """Documents mixed to the language targets, with sources of one language weighing the same.

    The feeds named in ``bulk`` form a domain of their own with three tenths
    of the weight, so that they do not fill the mix. Languages that
    ``LANGUAGES`` does not name, and documents without one, count as much as
    Spanish each.
    """
    domain = F.when(F.col("source").isin(*bulk), "bulk").otherwise("curated")
    weights = {("bulk",): 0.3, ("curated",): 0.7}
    weights |= {(d, lang): w for d in ("bulk", "curated") for lang, w in (LANGUAGES | {None: LANGUAGES["es"]}).items()}
    return mixing.mix(docs, weights, total_share, domain, max_epochs)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture as large as the corpus, in up to three epochs."""
    chosen = mixture(read_table(spark, folder, "documents"), 1.0, 3)
    return chosen.select("doc_id", F.col("_domain").alias("domain"), "lang", "source",
                         F.col("_epoch").alias("epoch"), F.col("_tokens").alias("n_tokens"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that stand elsewhere too."""
    kept = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    return alignment.align_tokens(read_table(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json"),
                                  read_model("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return webtext.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
