"""Fingerprints, bit-sliced comparison and groups against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyscope.llm import simhash
from tallyscope.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    n = max(1, len(words) - 3)
    shingles = [b" ".join(words[i:i + 4]) for i in range(n)] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b, c in ones.items() if 2 * c > len(shingles))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two three", "a b c d", "É\xa0x A b\tc d e f g",
                                  "word " * 700, " ".join(str(i % 97) for i in range(2000))])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 3, 4, 7])
def test_close_pairs_equal_brute_force(radius):
    draw = random.Random(radius)
    centres = [draw.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints, cells = [], []
    for cell, size in enumerate([1, 2, 63, 64, 65, 200, 1, 130]):
        for _ in range(size):
            value = draw.choice(centres)
            for _ in range(draw.randrange(7)):
                value ^= 1 << draw.randrange(64)
            prints.append(value)
            cells.append(cell)
    a, b = simhash.close_pairs(np.array(cells), np.array(prints, dtype=np.uint64), radius)
    found = {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist(), strict=True)}
    assert len(found) == len(a)
    assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                     if cells[i] == cells[j] and (prints[i] ^ prints[j]).bit_count() <= radius}


def brute_groups(prints):
    """Group of each fingerprint: the smallest position that chains of close fingerprints reach."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 5)  # so that large keys are cut here too
    draw = random.Random(5)
    texts = [None, "", "one", "One", None]
    for _ in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([30, 300]))]
        for _ in range(draw.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(50)}"
            texts.append(" ".join(copy))
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string"))
    group = {r.doc_id: r.component for r in found.collect()}
    expected = brute_groups([plain_fingerprint(t) for t in texts])
    assert group == dict(enumerate(expected))
    assert 10 < len(set(expected)) < len(texts)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    twice = simhash.near_duplicates(spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b")], schema)).collect()
    assert [r.component for r in twice] == [7, 7, 7]


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (200, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == len(roots) == 60 + 60 + 2
    assert all(root == (1 if node <= 60 else 100 if node < 200 else 200) for node, root in roots.items())
