"""Turns raw documents into packed training sequences.

Each stage reads what the one before it kept and wrote.  Toxic documents,
all but one of each group of near-duplicates and documents that hold benchmark
items are dropped, secrets are masked, and the rest is tokenized and packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm import decontamination, jobs, packing, secrets, simhash, toxicity
from tallyscope.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model scores under 0.3; a null text counts as empty."""
    scored = toxicity.with_toxicity(docs, jobs.fitted_toxicity(spark, sf_dir), score="_toxicity")
    return scored.where("_toxicity < 0.3").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id; of repeated rows one.

    Texts that are null or empty are one group."""
    ensure_checkpoint_dir(spark)
    # Numbered once: read anew, rows could be cut into other tasks and get other numbers.
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    named = rows.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row").alias("key"), "text")
    groups = simhash.near_duplicates(named, key="key", shingle=4, radius=4)
    extra = groups.where("key <> component").select(F.col("key._row").alias("_row"))
    return rows.join(extra, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item, null and repeated ones too."""
    return decontamination.without_items(docs, jobs.table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked and its length counted anew; null texts stay null."""
    clean = secrets.with_secrets(docs, mask=True)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens; a null text is only an end mark."""
    return packing.pack_documents(docs, jobs.vocabulary_path(), jobs.END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each writes its result for the next."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
