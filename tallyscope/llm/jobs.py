"""Jobs over the document tables of a data folder, each through one operator of this package."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm import (
    clustering,
    decontamination,
    divergence,
    html_text,
    language_model,
    packing,
    quality,
    secrets,
    simhash,
    substrings,
    token_files,
    toxicity,
    url_filter,
)
from tallyscope.session import ensure_checkpoint_dir

END_OF_TEXT = 1
#: Labelled rows that the toxicity model is fitted on, at most.
LABELLED_SAMPLE = 6000
HELD_OUT_LABELS = 2
HELD_OUT_TEXTS = 1
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(key: str, n: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(n)), F.lit(0))


def fitted_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents, without those held out."""
    labels = (table(spark, folder, "labels").where(fold("doc_id", 4) != HELD_OUT_LABELS)
              .where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(LABELLED_SAMPLE))
    labelled = table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return toxicity.fit_toxicity(labelled, sample_size=LABELLED_SAMPLE)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its nearest labelled examples; 0.3 and more counts as toxic."""
    texts = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(texts, fitted_toxicity(spark, folder), evidence="nearest")
    return scored.select("doc_id", (fold("doc_id", 4) == HELD_OUT_LABELS).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "nearest")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold a benchmark item, with the share of it that they hold."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of every document by kind, and list where they lie."""
    found = secrets.with_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != "checked")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and list the pieces of each document."""
    packed = packing.pack_documents(table(spark, folder, "documents"), vocabulary_path(), END_OF_TEXT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model learnt from four fifths of them."""
    texts = table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(texts.withColumn("held_out", fold("doc_id", 5) == HELD_OUT_TEXTS))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = html_text.with_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules, with the facts behind the most common ones."""
    facts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.with_quality(table(spark, folder, "documents").select("doc_id", "text"), facts=facts)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *facts, failed.alias("base_failed"), "kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.with_url_verdict(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to token files and list what these hold."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), path, vocabulary_path(), END_OF_TEXT)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds, and count what went."""
    left = substrings.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Put every usable embedding into one of 16 clusters."""
    return clustering.cluster_vectors(table(spark, folder, "embeddings"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the words of all sources within each language."""
    return divergence.source_divergence(table(spark, folder, "documents"))
