"""Bit packing and whole token files as exact round trips."""

import os
import random

import numpy as np
import pytest

from tallyscope.llm.token_files import pack_bits, read_token_files, read_token_parts, unpack_bits, write_token_files
from tallyscope.llm.tokens import TextEncoder


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000])
def test_bits_round_trip(width, n):
    draw = random.Random(n)
    ids = np.array([draw.randrange(1 << width) for _ in range(n)], dtype=np.uint32)
    bits = pack_bits(ids, width)
    assert len(bits) == -(-n // 64) * width * 8
    assert unpack_bits(bits, width, n).tolist() == ids.tolist()
    whole = int.from_bytes(bits, "little")
    assert all(whole >> i * width & ((1 << width) - 1) == ids[i] for i in range(n))


def test_files_hold_all_documents_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Same text.", "Same text.", "long " * 5000] + [f"text number {i} é" for i in range(600)]
    keys = [3 * i for i in range(len(texts))]
    table = spark.createDataFrame([(k, t, 0) for k, t in zip(keys, texts, strict=True)][::-1], "doc_id long, text string, start int")
    write_token_files(table.repartition(5), f"{scratch}/tokens", path, end_id=1)
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.doc_id)
    expected = TextEncoder(path, 1)(texts)
    assert [r.doc_id for r in rows] == keys
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [e.tolist() for e in expected]
    assert [r.start for r in rows] == (np.cumsum([0] + [len(e) for e in expected])[:-1]).tolist()
    assert [r.n_tokens for r in rows] == [len(e) for e in expected]
    stream = np.concatenate(expected).tolist()
    for start, stop in ((0, 1), (3, 700), (5100, 5900), (len(stream) - 1, None)):
        parts = sorted(read_token_parts(spark, f"{scratch}/tokens", start, stop).collect(), key=lambda r: r.start)
        assert [i for r in parts for i in np.frombuffer(r.ids, "<u4").tolist()] == stream[start:stop]
    some = read_token_parts(spark, f"{scratch}/tokens", documents=[keys[2], keys[400], -1]).collect()
    assert {tuple(r) for r in some} == {tuple(rows[2]), tuple(rows[400])}


def test_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/tokens", path, end_id=1)
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0
