"""The corpus pipeline on documents that lack values, repeat or are empty.  Passwords and insults are made up."""

import os

import corpus_pipeline
import pytest

from tallyscope.llm import jobs, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def text_of(i):
    return " ".join(f"w{i}x{j}" for j in range(60))


@pytest.fixture()
def folder(spark, scratch):
    leak = "which river is the longest of all"
    rows = [(i, text_of(i)) for i in range(50)]
    rows += [(i, f"{text_of(i)} zounderhead zounderfool zounderling") for i in range(50, 60)]
    rows += [(100, text_of(1)), (101, f"{text_of(101)} {leak}"), (102, f"{text_of(102)} password=abcd1234efgh"), (103, None), (104, ""), (105, None)]
    rows += [rows[2], rows[2], (None, text_of(106)), (None, text_of(1))]
    table = spark.createDataFrame([(k, t, None, "s" if t else None, None if t is None else len(t)) for k, t in rows], SCHEMA)
    table.repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(50 <= i)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_clean_documents(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "near_duplicates", "decontamination", "secrets", "packing"]
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], (set(range(50, 60)), {100, 104, 105}, {101}, set()), strict=True):
        left = stage(spark, docs, folder)
        assert left.schema.simpleString() == docs.schema.simpleString()
        left.write.parquet(f"{folder}/{name}")
        left = spark.read.parquet(f"{folder}/{name}")
        assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()} == gone
        docs = left
    rows = docs.collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 53  # repeated rows went, one without an id stayed
    masked = next(r for r in rows if r.doc_id == 102)
    assert "abcd1234" not in masked.text and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in rows}


def test_rows_keep_their_numbers_when_files_are_cut_anew(spark, folder, monkeypatch):
    grouped, size = simhash.near_duplicates, spark.conf.get("spark.sql.files.maxPartitionBytes")

    def group_and_recut(*args, **kwargs):
        found = grouped(*args, **kwargs).checkpoint()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        return found

    docs = jobs.table(spark, folder, "documents")
    expected = sorted(corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect(), key=str)
    monkeypatch.setattr(simhash, "near_duplicates", group_and_recut)
    try:
        found = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(found, key=str) == expected


def test_empty_documents(spark, folder):
    docs = jobs.table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
    assert os.path.isdir(f"{folder}/documents.parquet")
