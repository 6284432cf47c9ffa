"""Source differences against direct sums over all terms."""

import random
import re
from collections import Counter

import pytest

from tallyscope.llm import divergence


def plain_divergence(rows, min_texts, top):
    rows = [tuple("" if v is None else v for v in r) for r in rows]
    result = []
    for lang in {r[0] for r in rows}:
        texts, counts, total = Counter(), {}, Counter()
        for _, source, text in (r for r in rows if r[0] == lang):
            found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
            texts.update(set(found))
            counts.setdefault(source, Counter()).update(found)
            total.update(found)
        kept = [t for t, n in texts.items() if n >= min_texts]

        def shares(own):
            whole = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // whole for t in kept}

        p, q = {s: shares(own) for s, own in counts.items()}, shares(total)
        for source, own in p.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), name) for name, other in p.items() if name != source]
            terms = [(q[t] - own[t], t) for t in kept if counts[source][t] and own[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                result += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(result)


@pytest.mark.parametrize("held", [3, 4_000_000])
def test_equals_direct_sums(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_SUMS", held)
    draw = random.Random(held)
    words = ["the", "The", "Été", "été", "naïve", "a_b", "x1y", "語", "\U0001f600", *(f"{a}{b}" for a in "abcdefg" for b in "uvwxyz")]
    rows = []
    for _ in range(500):
        source = draw.choice(["s1", "s1", "s1", "s2", "s3", "s4", None])
        own = draw.sample(words, 8) if source == "s2" else words
        rows.append((draw.choice(["en", "en", "fr", None]), source, draw.choice([" ", ", ", "\n"]).join(draw.choices(own, k=draw.randrange(12)))))
    rows += [("en", "s5", None), ("en", "s6", ""), ("xx", "s1", "too rare"), ("xx", "s2", None), ("yy", "s1", "alone"), ("en", "s1", "the " * 30000)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, item int").repartition(5)
    found = [tuple(r) for r in divergence.source_divergence(table, min_texts=9, top=6).collect()]
    assert sorted(found) == plain_divergence(rows, 9, 6)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
