"""Quality rules as a cascade that asks the cheapest telling rule first.

A text is kept if it breaks no rule.  On a sample, the running time of each rule
and of the facts that rules share is measured, and which texts they reject.  The
rules are put in order of rejections per second, so that most bad texts meet only
a quick rule.  The order never changes the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.words import parts, shingle_hashes, words

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW = 8


class TextFacts:
    """What the rules ask about a text, each worked out when first asked for; a null text is empty."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.text)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, WHITE_SPACE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def n_exclamations(self) -> int:
        return self.raw.count(b"!")

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.raw.split(b"\n") if line.strip(WHITE_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a run of eight which occurs again in the text."""
        _, run, times = np.unique(shingle_hashes(self.words, WINDOW), return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[run] > 1)
        if not len(again):
            return 0
        change = np.zeros(self.n_words + 1, dtype=np.int64)
        np.add.at(change, again, 1)
        np.add.at(change, again + WINDOW, -1)
        return int((np.cumsum(change) > 0).sum())


Rule = tuple[str, Callable[[TextFacts], bool]]

#: Name and test of each rule; a text that passes a test is rejected.
RULES: list[Rule] = [
    ("few_words", lambda t: t.n_words < 20),
    ("symbols", lambda t: t.n_symbols > 0.3 * t.n_words),
    ("exclamations", lambda t: t.n_exclamations > 0.3 * t.n_words),
    ("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    ("repeated_words", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    ("repeated_lines", lambda t: 2 * t.n_dup_lines > 1 + t.text.count("\n")),
]


#: Facts that are kept once worked out; each may need those before it.
KEPT_FACTS = [name for name, value in vars(TextFacts).items() if isinstance(value, cached_property)]


def measure(texts: Iterable[str | None], rules: list[Rule]) -> tuple[Counter, Counter]:
    """Seconds that each kept fact took, and each rule once it had its facts; and how many texts
    broke which rules, as a number with a bit for each rule."""
    seconds: Counter = Counter()
    broken: Counter = Counter()
    for text in texts:
        own, bits = TextFacts(text), 0
        for fact in KEPT_FACTS:
            began = time.perf_counter()
            getattr(own, fact)
            seconds[fact] += time.perf_counter() - began
        for i, (name, test) in enumerate(rules):
            began = time.perf_counter()
            bits |= bool(test(own)) << i
            seconds[name] += time.perf_counter() - began
        broken[bits] += 1
    return seconds, broken


def facts_for(ask: Callable[[TextFacts], object]) -> set[str]:
    """The kept facts that a question about a text works out."""
    own = TextFacts("a")
    ask(own)
    return vars(own).keys() & set(KEPT_FACTS)


def cascade(seconds: dict[str, float], broken: dict[int, int], rules: list[Rule], facts: Iterable[str] = ()) -> list[Rule]:
    """The rules in order of rejections per second.

    Each rule is judged by the texts that the rules before it let through, and pays
    only for facts that neither they nor the caller, who wants `facts` in any case,
    have worked out.
    """
    ordered: list[int] = []
    known = set().union(*(facts_for(attrgetter(f)) for f in facts))
    left = dict(broken)

    def gain(i: int) -> tuple[float, float]:
        name, test = rules[i]
        cost = seconds.get(name, 0) + sum(seconds.get(f, 0) for f in facts_for(test) - known) + 1e-9
        return tuple(sum(n for bits, n in found.items() if bits >> i & 1) / cost for found in (left, broken))

    while len(ordered) < len(rules):
        best = max((i for i in range(len(rules)) if i not in ordered), key=gain)
        ordered.append(best)
        known |= facts_for(rules[best][1])
        left = {bits: n for bits, n in left.items() if not bits >> best & 1}
    return [rules[i] for i in ordered]


def measured_sample(texts: DataFrame, rules: list[Rule], sample_size: int) -> tuple[Counter, Counter]:
    """`measure` over about `sample_size` rows from everywhere in a table with one column, in its tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, broken = measure((t for batch in batches for part in parts(batch) for t in part.column(0).to_pylist()), rules)
        yield pa.record_batch({"name": pa.array([*seconds, *[None] * len(broken)], pa.string()),
                               "broken": pa.array([*[None] * len(seconds), *broken], pa.int64()),
                               "amount": pa.array([*seconds.values(), *broken.values()], pa.float64())})

    share = min(1.0, sample_size / max(texts.count(), 1))
    sums = (texts.sample(share, seed=1).mapInArrow(run, "name string, broken long, amount double")
            .groupBy("name", "broken").agg(F.sum("amount").alias("amount")).collect())
    return (Counter({r["name"]: r["amount"] for r in sums if r["name"] is not None}),
            Counter({r["broken"]: int(r["amount"]) for r in sums if r["name"] is None}))


def with_quality(texts: DataFrame, text: str = "text", rules: list[Rule] = RULES, sample_size: int = 2000,
                 facts: tuple[str, ...] = ()) -> DataFrame:
    """Add `kept`, and the named facts of each text as long columns.

    The rules are ordered by what they cost and reject on about `sample_size` rows
    from the whole table; this has no part in any verdict.  Null and empty texts
    are rejected, repeated rows are judged each.  New columns replace old ones of
    the same name.
    """
    ordered = cascade(*measured_sample(texts.select(text), rules, sample_size), rules, facts)
    tests = [test for _, test in ordered]
    kind = pa.struct([(f, pa.int64()) for f in facts] + [("kept", pa.bool_())])

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for part in parts(batch):
                for value in part.to_pylist():
                    own = TextFacts(value)
                    rows.append({"kept": not any(test(own) for test in tests)} | {f: getattr(own, f) for f in facts})
            yield pa.array(rows, kind)

    fields = "".join(f"{f} long, " for f in facts) + "kept boolean"
    judged = texts.withColumn("_judged", F.arrow_udf(judge, fields)(F.col(text)))
    return judged.withColumns({f: F.col(f"_judged.{f}") for f in (*facts, "kept")}).drop("_judged")
