"""Nearest examples against brute force, and accuracy on texts not learned from.  Insults here are made up."""

import math
import random
from collections import Counter

import numpy as np

from tallyscope.llm import toxicity


def test_search_equals_brute_force(monkeypatch):
    draw = random.Random(4)
    vectors = []
    for _ in range(500):
        raw = {t: draw.random() for t in draw.sample(range(12), draw.randrange(4))}
        norm = sum(w * w for w in raw.values()) ** 0.5
        vectors.append({t: w / norm for t, w in raw.items()})
    vectors += vectors[:40]
    flat = [(np.array(list(v), np.int64), np.array(list(v.values()))) for v in vectors]
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    index = toxicity.BlockMaxIndex(flat, 12)
    for skip, query in enumerate(vectors[:80]):
        scores = [(round(sum(w * v.get(t, 0) for t, w in query.items()), 9), i) for i, v in enumerate(vectors) if i != skip]
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1]))
        expected = [s for s in best if len(best) < 10 or s[0] >= best[9][0] - 1e-8]
        found = index.nearest(flat[skip], 10, skip=skip)
        assert {i for _, i in found} == {i for _, i in expected}


def test_texts_compared_together_find_the_same_examples(monkeypatch):
    draw = random.Random(9)
    flat = []
    for _ in range(300):
        terms = [t for t in range(40) if draw.random() < 1 / (1 + t % 9)]
        flat.append((np.array(terms, np.int64), np.array([draw.random() for _ in terms])))
    monkeypatch.setattr(toxicity, "BLOCK", 32)
    monkeypatch.setattr(toxicity, "COMMON_SHARE", 0.3)
    index = toxicity.BlockMaxIndex(flat, 40)
    assert 0 < len(index.matrix) < 40
    together = index.nearest_of_each(flat, 5, list(range(300)))
    for i, (query, near) in enumerate(zip(flat, together, strict=True)):
        whole = dict(zip(query[0].tolist(), query[1].tolist(), strict=True))
        sums = [(sum(whole.get(t, 0) * w for t, w in zip(*map(np.ndarray.tolist, v), strict=True)), e)
                for e, v in enumerate(flat) if e != i]
        best = sorted((s for s in sums if s[0] > 0), key=lambda s: (-s[0], s[1]))[:5]
        assert [e for _, e in near[:5]] == [e for _, e in best]
        assert all(math.isclose(c, s, abs_tol=1e-8) for (c, _), (s, _) in zip(near, best))


def test_curve_never_falls():
    draw = random.Random(5)
    votes = np.array([draw.randrange(20) / 20 for _ in range(400)])
    labels = np.array([float(draw.random() < v) for v in votes])
    x, y = toxicity.monotone_curve(votes, labels)
    assert (np.diff(x) > 0).all() and (np.diff(y) > -0.02).all() and 0 <= y.min() <= y.max() <= 1


def text_of(draw, bad):
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 7))) for _ in range(60)]
    for _ in range(3 * bad):
        words[draw.randrange(60)] = draw.choice(["Zounder", "zilchkopf", "zilchnase,"])
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(6)
    rows = [(i, text_of(draw, i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(rows[:800] + [(1, None, 1), (2, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    new = [(i, t, "x") for i, t, _ in rows[800:]] + [(5000, None, "x"), (5001, "", "x"), (5001, "", "x")]
    table = spark.createDataFrame(new, "doc_id long, text string, score string")
    scores = toxicity.with_toxicity(table, model, evidence="near").collect()
    assert len(scores) == len(new)
    right = [(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scores if r.doc_id < 5000]
    assert sum(right) >= 0.97 * len(right)
    assert all(r.score < 0.3 and r.near == [] for r in scores if r.doc_id >= 5000)
    nothing = toxicity.fit_toxicity(labelled.limit(0))
    assert {r.score for r in toxicity.with_toxicity(table, nothing).collect()} == {0.0}


def test_texts_without_telling_terms_have_neighbours():
    draw = random.Random(7)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(40)]
    labels = [int(i % 10 == 0) for i in range(40)]
    model = toxicity.ToxicityModel(toxicity.example_table([(i, t, y, 0) for i, (t, y) in enumerate(zip(texts, labels, strict=True))]))
    assert not model.whole and not model.beginnings
    for i, text in enumerate(texts):
        score, near = model.score(text)
        assert near[0] == i and (score >= 0.3) == labels[i]
        assert model.score(text + " and more")[1][0] == i


def test_few_balanced_labels_suffice():
    draw = random.Random(9)
    mild, harsh = (["".join(draw.choices(letters, k=5)) for _ in range(30)] for letters in ("abcd", "efgh"))
    texts = [" ".join(draw.choices(harsh if i % 2 else mild, k=20)) for i in range(24)]
    model = toxicity.ToxicityModel(toxicity.example_table([(i, t, i % 2, 0) for i, t in enumerate(texts[:12])]))
    assert [model.score(t)[0] >= 0.5 for t in texts[12:]] == [i % 2 == 1 for i in range(12)]


def test_scores_equal_a_plain_search():
    draw = random.Random(10)
    texts = [text_of(draw, i % 4 == 0) for i in range(300)]
    labels = [int(i % 4 == 0) for i in range(200)]
    model = toxicity.ToxicityModel(toxicity.example_table([(7 * i, texts[i], labels[i], 0) for i in range(200)]), neighbours=9)
    telling = [(t, True) for t in model.whole] + [(t, False) for t in model.beginnings]
    assert telling

    def counts(text):
        words = toxicity.words_of(text)
        own = Counter(("word", w) for w in words)
        for term, whole in telling:
            own["term", term, whole] = sum(w == term if whole else w.startswith(term) for w in words)
        return {t: n for t, n in own.items() if n}

    every = [counts(t) for t in texts]
    present = Counter(t for c in every[:200] for t in c)

    def vector(own):
        raw = {t: (1 + math.log(n)) * (math.log(201 / (1 + present[t])) + 1) * (1 if t[0] == "word" else toxicity.EMPHASIS)
               for t, n in own.items() if t in present}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    examples = [vector(c) for c in every[:200]]

    def vote(query, skip=None):
        near = sorted(((round(sum(w * e.get(t, 0) for t, w in query.items()), 9), -i) for i, e in enumerate(examples) if i != skip), reverse=True)
        near = [x for x in near if x[0] >= near[8][0] - 1e-9]
        weights = [(c / near[0][0]) ** toxicity.SHARPNESS for c, _ in near]
        return sum(w * labels[-i] for w, (_, i) in zip(weights, near, strict=True)) / sum(weights), [-7 * i for _, i in near[:3]]

    curve = toxicity.monotone_curve(np.array([round(vote(e, i)[0], 9) for i, e in enumerate(examples)]), np.array(labels, float))
    for text, own in zip(texts[200:], every[200:], strict=True):
        votes, near = vote(vector(own))
        score, evidence = model.score(text)
        assert abs(score - np.interp(votes, *curve)) < 1e-6 and evidence == near


def test_very_long_text_and_nothing_to_score(spark):
    labelled = spark.createDataFrame([(i, f"calm words {i}" if i % 2 else f"zounder {i}", i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    table = spark.createDataFrame([(1, "calm words " * 200_000)], "doc_id long, text string")
    assert 0 <= toxicity.with_toxicity(table, model).first()["score"] <= 1
    assert toxicity.with_toxicity(table.limit(0), model).count() == 0
