"""Word counts and the tree against brute force, and the tree beats counts alone."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tallyscope.llm import language_model
from tallyscope.llm.language_model import score_texts


def made_up_texts(n):
    draw = random.Random(8)
    follows = {"red": ["fish", "fish", "sun"], "fish": ["swims", "eats"], "sun": ["sets"], "swims": ["red", "off"]}
    texts = []
    for _ in range(n):
        word, words = "red", []
        for _ in range(draw.randrange(1, 60)):
            words.append(word if draw.random() < 0.9 else f"Rare{draw.randrange(3000)}")
            word = draw.choice(follows.get(word, ["red", "sun", "fish"]))
        texts.append(" ".join(words))
    return texts


def test_counts_equal_brute_force_and_tree_beats_them(spark):
    texts = made_up_texts(600) + [None, "", " ", "never seen before"]
    rows = [(i, t, i % 5 == 1, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score string").repartition(3)
    found = {r.doc_id: r for r in score_texts(table, frequent_share=0.01).collect()}
    split = lambda t: (t or "").lower().split() + [""]
    seen = Counter(w for _, t, held, _ in rows if not held for w in split(t))
    total = sum(seen.values())
    assert len(found) == len(rows)
    for i, text, held, _ in rows:
        r, words = found[i], split(text)
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(words), total)
        assert r.n_known == sum(w in seen for w in words)
        assert math.isclose(r.base_score, base, abs_tol=1e-6) and r.score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def brute_force_tree(texts, depth, least, smoothing):
    """The next-word probability after any words, worked out with plain dictionaries; and the states."""
    runs = [[""] + t.lower().split() + [""] for t in texts]
    seen = Counter(w for run in runs for w in run[1:])
    total = sum(seen.values())
    follows = {}
    for run in runs:
        for i in range(1, len(run)):
            for size in range(1, min(depth, i) + 1):
                follows.setdefault(tuple(run[i - size:i]), Counter())[run[i]] += 1
    states = {}

    def p(context, word):
        if not context:
            return (seen[word] + 0.5) / (total + 0.5 * (len(seen) + 1))
        shorter = p(context[1:], word)
        if context not in states:
            return shorter
        n = states[context]
        return (n[word] + smoothing * shorter) / (n.total() + smoothing)

    for context in sorted(follows, key=len):
        n = follows[context]
        size = n.total()
        gain = sum(k * math.log(k / size / p(context[1:], w)) for w, k in n.items()) if size >= least else 0
        if size >= least and gain > 0.5 * len(n) * math.log(size):
            states[context] = n
    return p, states, [*seen, "never seen"]


def test_tree_equals_brute_force_and_grows_with_the_texts(spark):
    sizes = []
    for n in (150, 1500):
        texts = [f"{t} name{i // 30} likes food{i // 30}" for i, t in enumerate(made_up_texts(n))]
        p, states, words = brute_force_tree(texts, 3, 20, 20.0)
        sizes.append(len(states))
        assert all(math.isclose(sum(p(context, w) for w in words), 1) for context in list(states)[:20])
        rows = [(i, t, False) for i, t in enumerate(texts)] + [(n, "red fish new sun sets", True)]
        table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
        found = {r.doc_id: r.score for r in score_texts(table, frequent_share=0.003).collect()}
        for i, text, _ in rows[-60:]:
            run = ["", *text.lower().split(), ""]
            score = sum(math.log10(p(tuple(run[max(0, at - 3):at]), run[at])) for at in range(1, len(run)))
            assert math.isclose(found[i], score, abs_tol=1e-6)
    assert sizes[1] > 3 * sizes[0]


def test_tables_without_rows_or_training(spark):
    schema = "doc_id long, text string, held_out boolean"
    assert score_texts(spark.createDataFrame([], schema)).count() == 0
    only = score_texts(spark.createDataFrame([(1, "a b", True), (1, "a b", True)], schema)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in only] == [(3, 0, 0)] * 2


def test_occurrences_pack_small_and_score_alike_in_pieces(monkeypatch):
    texts = [(t.lower().split(), i) for i, t in enumerate(made_up_texts(3000))]
    number = {w: i + 1 for i, w in enumerate(sorted({w for t, _ in texts for w in t}))}
    words = np.array([number[w] for t, _ in texts for w in t], np.uint64)
    text = np.array([2 * i for t, i in texts for _ in t], np.uint64)
    before = language_model.contexts_of(words, text, 3, len(number))
    rows = list(language_model._dealt(language_model.FOLLOWERS, before[0], 1, [words, text, np.zeros_like(words), *before]))
    assert sum(len(r["data"]) for r in rows) < 8 * len(words)
    counts = np.bincount(words.astype(np.int64)).astype(float)
    score = language_model._score_followers(SimpleNamespace(value=(None, None, counts)), 3, len(words), len(number), 20, 20.0)

    def sums():
        found = np.zeros(len(texts))
        for batch in score(iter([language_model._batch(rows, pa.list_(pa.int64()))])):
            for row in batch.to_pylist():
                at, *_, own = language_model.unpacked(row, 5)
                found[at.astype(np.int64)] += own.view(np.float64)
        return found

    whole = sums()
    monkeypatch.setattr(language_model, "TASK_WORDS", len(words) // 20)
    assert whole.min() < 0 and np.allclose(whole, sums())
