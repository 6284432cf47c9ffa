"""Token ids against the tokenizer itself, and packing as an exact round trip."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyscope.llm.packing import closest_fill, pack_documents
from tallyscope.llm.tokens import TextEncoder

ODD = [None, "", " ", "It's THE end.", "a b c\x1cd\x85e", "é ́x ẞ İ ΣΣ",
       "<|endoftext|> x<|startoftext|>y", "don't!!'ll 12,345\r\n\r\nnaïve 日本語 🙂🙂", "x" * 3000, "a b " * 5000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizer(folder, name):
    path = os.path.join(folder, name)
    plain, encode = Tokenizer.from_file(path), TextEncoder(path, end_id=1)
    for texts in (ODD, ODD[::-1], []):
        expected = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
        assert [ids.tolist() for ids in encode(texts)] == expected


def test_fill_comes_closest():
    draw = random.Random(3)
    for _ in range(300):
        lengths = [draw.randrange(1, 40) for _ in range(draw.randrange(12))]
        capacity = draw.randrange(1, 100)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= capacity}
        taken = closest_fill({n: lengths.count(n) for n in lengths}, capacity)
        assert sum(n * k for n, k in taken.items()) == max(sums)
        assert all(k <= lengths.count(n) for n, k in taken.items())


@pytest.mark.parametrize("texts", [ODD, ["word " * n for n in range(400)], ["same text"] * 500, ["of " * 1500] * 9, []])
def test_every_token_lies_in_one_place(spark, folder, texts):
    path = os.path.join(folder, "word_bpe_49k.json")
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack_documents(table.repartition(2), path, 1, window=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = TextEncoder(path, 1)(texts)
    for i, ids in enumerate(expected):
        own = sorted(pieces.pop(i))
        assert [x for _, part, _ in own for x in part] == ids.tolist()
        assert [s for s, _, _ in own] == np.cumsum([0] + [len(p) for _, p, _ in own])[:-1].tolist()
        assert {n for _, _, n in own} == {len(ids)}
    assert not pieces
    short = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        total = sum(n for _, n in parts)
        assert total <= 256 and total & (total - 1) == 0
        short += total < 256
    assert short <= 2 * 8
