"""Facts against brute force, and verdicts that don't depend on the order of rules."""

import random
import re

from tallyscope.llm.quality import RULES, TextFacts, cascade, measure, measured_sample, with_quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {w for w in windows if windows.count(w) > 1}
    lines = text.split("\n")
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if w in twice for k in range(8)}),
    }


def made_up_texts():
    draw = random.Random(9)
    parts = ["a ", "b ", "é\xa0ü ", "\n", "same line here\n", "one two three four five six seven eight nine ", "#* ", "\x1c", "\t\r", "Long! "]
    return ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(400)]


def test_facts_equal_brute_force():
    texts = made_up_texts()
    assert sum(plain(t)["n_repeat_words"] > 0 for t in texts) > 50
    for text in texts:
        facts = TextFacts(text)
        assert {name: getattr(facts, name) for name in plain(text)} == plain(text)


def test_cascade_keeps_the_verdict_and_asks_telling_rules_first(spark):
    texts = made_up_texts() + ["word and more " * 2 + " ".join(f"w{i}" for i in range(60)), None]
    never = ("never", lambda t: False)
    ordered = cascade(*measure(texts, [never, *RULES]), [never, *RULES])
    names = [name for name, _ in ordered]
    telling = {name for name, test in RULES if any(test(TextFacts(t)) for t in texts)}
    assert telling == set(names[:len(telling)]) and sorted(names) == sorted(["never", *(n for n, _ in RULES)])
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    found = {r.doc_id: (r.kept, r.n_words) for r in with_quality(table, facts=("n_words",)).collect()}
    facts = [TextFacts(t) for t in texts]
    assert found == {i: (not any(test(f) for _, test in RULES), f.n_words) for i, f in enumerate(facts)}
    assert found[400][0] and not found[401][0]
    assert with_quality(table.limit(0)).count() == 0


def test_shared_facts_are_paid_once_and_caught_texts_count_once():
    rules = [("lines", lambda t: t.n_dup_lines > 1), ("symbols", lambda t: t.n_symbols > t.n_words),
             ("few", lambda t: t.n_words < 20), ("also_few", lambda t: t.n_words < 10)]
    seconds = {"words": 10.0, "n_symbols": 1.0, "n_dup_lines": 6.0, "also_few": 0.1}
    broken = {0b1100: 20, 0b0010: 5, 0b0001: 6, 0b0000: 50}
    names = lambda *facts: [name for name, _ in cascade(seconds, broken, rules, facts)]
    # Once the words are split for the first rule, symbols cost 1 second and not 11.
    assert names() == ["few", "symbols", "lines", "also_few"]
    assert names("n_dup_lines", "n_words")[:2] == ["few", "lines"]
    assert [name for name, _ in cascade({}, {}, rules)] == ["lines", "symbols", "few", "also_few"]


def test_sample_is_measured_in_tasks_and_very_long_texts_are_judged(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, long), (1, long), (2, long + " same words" * 200_000), (3, ""), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    seconds, broken = measured_sample(table.select("text"), RULES, 100)
    assert sum(broken.values()) == 5 and broken[0] == 2 and seconds["words"] > 0
    found = sorted((r.doc_id, r.kept) for r in with_quality(table).collect())
    assert found == [(1, True), (1, True), (2, False), (3, False), (4, False)]
