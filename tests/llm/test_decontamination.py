"""Containment search against comparing every item with every document."""

import random

from tallyscope.llm.decontamination import contained_items, without_items
from tallyscope.llm.words import plain_words


def runs(text, size):
    words = plain_words(text)
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def holds(document, item):
    size = min(5, len(plain_words(item)))
    own = runs(item, size) if size else set()
    return bool(own) and len(own & runs(document, size)) >= 0.8 * len(own)


def test_equals_all_comparisons(spark):
    draw = random.Random(2)
    text = lambda n: [f"w{draw.randrange(300)}" for _ in range(n)]
    items = [text(draw.choice([1, 3, 5, 6, 9, 16, 17, 60])) for _ in range(40)]
    documents = [text(40) for _ in range(5)]
    for item in items:
        for _ in range(2):
            part = item[draw.randrange(min(3, len(item))):]
            if draw.random() < 0.4:
                part[draw.randrange(len(part))] = "other"
            spot = [w.capitalize() + draw.choice(["", ",", "."]) for w in part]
            documents.append(text(draw.choice([0, 10, 3000])) + spot + text(7))
    items = [" ".join(w) for w in items] + [None, "", " ".join(items[5])]
    documents = [" ".join(w) for w in documents] + [None, ""]
    expected = {(i, d) for i, item in enumerate(items) for d, doc in enumerate(documents) if holds(doc, item)}
    assert len(expected) > 30
    item_rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    doc_rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(documents)], "doc_id long, text string, hits int")
    for block in (20_000_000, 700):
        found = contained_items(doc_rows, item_rows, block_characters=block).collect()
        assert sorted((r.item_id, r.doc_id) for r in found) == sorted(expected)
        left = without_items(doc_rows.union(doc_rows), item_rows, block_characters=block).collect()
        assert sorted(r.doc_id for r in left) == sorted(2 * list(set(range(len(documents))) - {d for _, d in expected}))
    assert contained_items(doc_rows.limit(0), item_rows).count() == 0
    assert contained_items(doc_rows, item_rows.limit(0)).count() == 0


def test_scripts_without_spaces(spark):
    items = spark.createDataFrame([(1, "東京は日本の首都です"), (2, "猫"), (3, "大阪は日本の首都です"), (4, "กรุงเทพ")], "item_id long, text string")
    texts = ["昔から東京は日本の首都です。", "黒い猫がいる", "犬", "เมืองกรุงเทพฯ", "no such text"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.item_id, r.doc_id) for r in contained_items(documents, items).collect()}
    assert found == {(1, 0), (2, 1), (4, 3)}
