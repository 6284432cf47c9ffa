"""Removed passages against plain Python over all windows."""

import random

import pytest

from tallyscope.llm.substrings import without_repeats


def plain_result(rows, window):
    split = [(k, (t or "").encode().split()) for k, t in rows]
    first = {}
    for key, own in split:
        for i in range(len(own) - window + 1):
            run = tuple(own[i:i + window])
            first[run] = min(first.get(run, 1 << 70), 1 << 69 if key is None else key)
    result = []
    for key, own in split:
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < (1 << 69 if key is None else key):
                gone.update(range(i, i + window))
        result.append((key, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return sorted(result, key=str)


@pytest.mark.parametrize("window,shard", [(50, 4_000_000), (12, 3_000), (5, 20_000)])
def test_equals_plain_python(spark, window, shard):
    draw = random.Random(window)
    vocabulary = [f"w{i}" for i in range(60)] + ["É\xa0x", "語", "a", "a", "\U0001f600"]
    passages = [draw.choices(vocabulary, k=draw.randrange(window - 2, 3 * window)) for _ in range(8)]
    rows = []
    for i in range(120):
        own = draw.choices(vocabulary, k=draw.randrange(80))
        for _ in range(draw.randrange(4)):
            part = list(draw.choice(passages))
            if draw.random() < 0.3:
                part[draw.randrange(len(part))] = "edited"
            own[draw.randrange(len(own) + 1):0] = part
        rows.append((i * 7 % 120, draw.choice([" ", "\n", " \t "]).join(own)))
    rows += rows[:10] + [(-5, rows[3][1]), (None, rows[4][1]), (None, rows[4][1]), (None, " ".join(f"n{i}" for i in range(99)))] * 2
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "same " * 5000), (505, "same " * 400), (506, " ".join(passages[0]) * 300)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int").repartition(6)
    found = sorted((tuple(r) for r in without_repeats(table, window=window, shard_characters=shard).collect()), key=str)
    assert found == plain_result(rows, window)
    assert sum(r[2] for r in found) > 1000


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
