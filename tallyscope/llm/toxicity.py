"""Toxicity scores from the nearest labelled examples.

Labelled texts become TF-IDF vectors over all words of the labelled sample.
Terms that mark toxic text there, words or first letters of words, weigh more,
so that a few of them count in a long text.  A text is compared with all
examples by exact cosine through an index that keeps the largest weight of each
common term per block of examples, so that blocks which can't hold a near
neighbour are skipped.  The neighbours vote, close ones far more than
distant ones, and a monotone curve fitted on the examples themselves turns votes
into probabilities.  A text with the very words of an example is judged by that
example's label.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.words import give_back_memory, parts

PREFIX_LENGTHS = (4, 5, 6, 7, 8)
BLOCK = 512
#: Terms in more than this share of the examples lie in the index's matrix.
COMMON_SHARE = 0.1
#: Texts that are compared with the examples at once.
TOGETHER = 64
WORD = re.compile(r"[^\W\d_]+")
#: How much more a term that marks toxic text weighs than another one as rare.
EMPHASIS = 10.0
#: Power of the cosine in a vote: a copy outvotes any number of texts that only share common words.
SHARPNESS = 8
#: Numbers of terms and their weights.
Vector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Exact search for the examples with the highest cosine, skipping blocks by their bound.

    Common terms lie in a matrix of their weights in all examples, with the
    largest of each block, and are compared for several queries at once; the
    postings of all other terms are short and summed first.
    """

    def __init__(self, vectors: list[Vector], n_terms: int):
        sizes = np.array([len(t) for t, _ in vectors], np.int64)
        terms = np.concatenate([t for t, _ in vectors] or [np.zeros(0, np.int64)])
        weights = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        owners = np.repeat(np.arange(len(vectors)), sizes)
        # Examples with the same most common term, as those of one language have, share a block.
        use = np.bincount(terms, minlength=n_terms)
        by_use = np.lexsort((terms, -use[terms], owners))
        most_common = np.full(len(vectors), -1)
        most_common[sizes > 0] = terms[by_use[(np.cumsum(sizes) - sizes)[sizes > 0]]]
        self.examples = np.argsort(most_common, kind="stable")
        self.places = np.argsort(self.examples)
        self.n_blocks = -(-len(vectors) // BLOCK)
        slots = self.places[owners]
        common = np.flatnonzero(use > COMMON_SHARE * len(vectors))
        self.column = np.full(n_terms, -1, np.int32)
        self.column[common] = np.arange(len(common))
        dense = self.column[terms] >= 0
        self.matrix = np.zeros((len(common), self.n_blocks * BLOCK))
        self.matrix[self.column[terms[dense]], slots[dense]] = weights[dense]
        self.largest = self.matrix.reshape(len(common), self.n_blocks, BLOCK).max(axis=2, initial=0.0)
        terms, slots, weights = terms[~dense], slots[~dense], weights[~dense]
        order = np.lexsort((slots, terms))
        self.slots, self.weights = slots[order].astype(np.int32), weights[order]
        self.start = np.r_[0, np.cumsum(np.bincount(terms, minlength=n_terms))].astype(np.int32)

    def _by_rare_terms(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms outside the matrix add to the cosine of each example."""
        starts, ends = self.start[terms], self.start[terms + 1]
        spans = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        if not spans:
            return np.zeros(self.n_blocks * BLOCK)
        own = np.repeat(weights, ends - starts) * np.concatenate([self.weights[s] for s in spans])
        return np.bincount(np.concatenate([self.slots[s] for s in spans]), own, self.n_blocks * BLOCK)

    def nearest(self, query: Vector, k: int, skip: int | None = None) -> list[tuple[float, int]]:
        """(cosine, example) of the k nearest and of all that tie with the last; `skip` is left out."""
        return self.nearest_of_each([query], k, None if skip is None else [skip])[0]

    def nearest_of_each(self, queries: list[Vector], k: int, skip: list[int] | None = None) -> list[list[tuple[float, int]]]:
        """`nearest` of several queries, each without its own example in `skip`."""
        if not self.n_blocks or not queries:
            return [[] for _ in queries]
        common = np.zeros((len(queries), len(self.matrix)))
        cosines = np.empty((len(queries), self.n_blocks, BLOCK))
        for i, (terms, weights) in enumerate(queries):
            column = self.column[terms]
            dense = column >= 0
            common[i, column[dense]] = weights[dense]
            cosines[i] = self._by_rare_terms(terms[~dense], weights[~dense]).reshape(self.n_blocks, BLOCK)
        bounds = cosines.max(axis=2) + common @ self.largest
        every = np.arange(len(queries))
        best = bounds.argmax(axis=1)

        def add_common(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)).tolist():
                rows = np.flatnonzero(wanted[:, block])
                cosines[rows, block] += common[rows] @ self.matrix[:, block * BLOCK:(block + 1) * BLOCK]
            if skip is not None:
                cosines.reshape(len(queries), -1)[every, self.places[skip]] = 0

        first = np.arange(self.n_blocks) == best[:, None]
        add_common(first)
        least = np.partition(cosines[every, best], -k, axis=1)[:, -k] if k <= BLOCK else np.zeros(len(queries))
        # No example of a block comes closer than its bound.
        open_ = (bounds > 0) & (bounds >= least[:, None] - 1e-9)
        add_common(open_ & ~first)
        cosines[~(open_ | first)] = 0
        return [self._hits(own, k) for own in cosines.reshape(len(queries), -1)]

    def _hits(self, cosines: np.ndarray, k: int) -> list[tuple[float, int]]:
        least = max(0.0, float(np.partition(cosines, -k)[-k])) if len(cosines) > k else 0.0
        hits = np.flatnonzero((cosines > 0) & (cosines >= least - 1e-9))
        return sorted(((round(float(cosines[i]), 9), int(self.examples[i])) for i in hits), key=lambda x: (-x[0], x[1]))


def monotone_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step curve that fits the labels best, smoothed by one pseudo-example."""
    pools: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), labels.tolist(), strict=True)):
        if pools and pools[-1][0] == vote:
            pools[-1][1] += label
            pools[-1][2] += 1
        else:
            pools.append([vote, label, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
    rate = float(labels.mean()) if len(labels) else 0.0
    return np.array([p[0] for p in pools]), np.array([(p[1] + rate) / (p[2] + 1) for p in pools])


def digest(words: list[str]) -> bytes:
    return hashlib.sha256(" ".join(words).encode("utf-8", "surrogatepass")).digest()


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def telling_terms(words: pa.ListArray, labels: np.ndarray, min_deviation: float, min_examples: int,
                  max_terms: int) -> list[tuple[str, bool]]:
    """Words, and beginnings of words, whose examples are toxic far more often than chance allows, each
    with whether it is a whole word.  Of more than `max_terms` the most telling ones; others keep their usual weight."""
    # Copies of one text would lend their rare words false weight, so examples
    # that share their three longest words count once.
    single = {tuple(sorted(own.as_py(), key=lambda w: (-len(w), w))[:3]): i for i, own in enumerate(words)}
    chosen = np.array(sorted(single.values()), np.int64)
    words, toxic = words.take(pa.array(chosen)), labels[chosen]
    rate = toxic.mean() if len(toxic) else 0.0
    if not 0 < rate < 1:
        return []
    coded = words.flatten().dictionary_encode()
    vocabulary, terms = coded.dictionary, coded.indices.to_numpy()
    owners = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
    toxic_words = np.unique(terms[toxic[owners] > 0])
    ranked = []
    for length in (None, *PREFIX_LENGTHS):
        names, part = vocabulary, np.arange(len(vocabulary))
        if length:
            cut = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
            longer = pc.greater(pc.utf8_length(vocabulary), length).to_numpy(zero_copy_only=False)
            names, part = cut.dictionary, np.where(longer, cut.indices.to_numpy(), len(cut.dictionary))
        n = len(names) + 1
        owner, term = np.divmod(np.unique(owners * n + part[terms]), n)
        seen, hits = np.bincount(term, minlength=n)[:-1], np.bincount(term, toxic[owner], n)[:-1]
        # A beginning that only one or two toxic words have says no more than those words.
        varied = np.bincount(part[toxic_words], minlength=n)[:-1] >= 3 if length else seen > 0
        deviation = (hits - seen * rate) / np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
        for i in np.flatnonzero((seen >= min_examples) & (deviation >= min_deviation) & (2 * hits > seen) & varied).tolist():
            ranked.append((-deviation[i], names[i].as_py(), not length))
    return [(term, whole) for _, term, whole in sorted(ranked)[:max_terms]]


class ToxicityModel:
    """Scores texts by their nearest labelled examples."""

    def __init__(self, examples: pa.Table, neighbours: int = 25, min_deviation: float = 7.0, min_examples: int = 8,
                 max_terms: int = 2000):
        """examples: as `example_table` gives them."""
        words, counts = (examples[c].combine_chunks() for c in ("words", "counts"))
        self.labels = examples["toxic"].to_numpy().astype(float)
        self.keys = examples["key"].to_pylist()
        self.neighbours, self.rate = neighbours, float(self.labels.mean()) if len(self.labels) else 0.0
        telling = telling_terms(words, self.labels, min_deviation, min_examples, max_terms)
        self.whole = {term: i for i, (term, whole) in enumerate(telling) if whole}
        self.beginnings = {term: i for i, (term, whole) in enumerate(telling) if not whole}
        self.first_letters = {term[:PREFIX_LENGTHS[0]] for term in self.beginnings}
        self.numbers = {w: i for i, w in enumerate(pc.unique(words.flatten()).to_pylist(), len(telling))}
        self.idf = np.ones(len(telling) + len(self.numbers))
        self.same: dict[bytes, list[int]] = {}
        for i, (own, name) in enumerate(zip(words, examples["digest"].to_pylist(), strict=True)):
            if len(own):
                self.same.setdefault(name, []).append(i)
        vectors = [self.count(dict(zip(w.as_py(), n.as_py(), strict=True))) for w, n in zip(words, counts, strict=True)]
        present = np.bincount(np.concatenate([t for t, _ in vectors] or [np.zeros(0, np.int64)]), minlength=len(self.idf))
        self.idf = np.log((1 + len(vectors)) / (1 + present)) + 1
        self.idf[:len(telling)] *= EMPHASIS
        vectors = [self.weigh(v) for v in vectors]
        self.index = BlockMaxIndex(vectors, len(self.idf))
        # The votes are calibrated on the examples, each judged by the others.
        told = np.array([len(t) > 0 for t, _ in vectors], bool)
        self.silent = float((self.labels[~told].sum() + self.rate) / ((~told).sum() + 1))
        judged = np.flatnonzero(told).tolist()
        votes = [self.vote(near) for at in range(0, len(judged), TOGETHER) for own in [judged[at:at + TOGETHER]]
                 for near in self.index.nearest_of_each([vectors[i] for i in own], neighbours, skip=own)]
        self.curve = monotone_curve(np.array(votes), self.labels[told])

    def count(self, words: dict[str, int]) -> Vector:
        """How often a text has each telling term and each word of the sample."""
        counts: dict[int, int] = {}
        for word, n in words.items():
            if word in self.numbers:
                counts[self.numbers[word]] = n
                if word in self.whole:
                    counts[self.whole[word]] = n
            if word[:PREFIX_LENGTHS[0]] in self.first_letters:
                for length in PREFIX_LENGTHS:
                    term = self.beginnings.get(word[:length]) if len(word) >= length else None
                    if term is not None:
                        counts[term] = counts.get(term, 0) + n
        return np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), float, len(counts))

    def weigh(self, counts: Vector) -> Vector:
        weights = (1 + np.log(counts[1])) * self.idf[counts[0]]
        return counts[0], weights / np.sqrt((weights ** 2).sum())

    def vote(self, near: list[tuple[float, int]]) -> float:
        if not near:
            return self.rate
        # Relative to the nearest, so that small cosines don't vanish.
        weights = [(c / near[0][0]) ** SHARPNESS for c, _ in near]
        return round(sum(w * self.labels[i] for w, (_, i) in zip(weights, near, strict=True)) / sum(weights), 9)

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Probability that the text is toxic, and the keys of its three nearest examples."""
        return self.scores([text])[0]

    def scores(self, texts: list[str | None]) -> list[tuple[float, list[int]]]:
        """`score` of several texts, compared with the examples together."""
        found: list[tuple[float, list[int]]] = [(self.silent, [])] * len(texts)
        queries: dict[int, Vector] = {}
        for i, text in enumerate(texts):
            words = words_of(text)
            same = self.same.get(digest(words))
            if same:
                found[i] = float((self.labels[same].sum() + self.rate) / (len(same) + 1)), [self.keys[e] for e in same[:3]]
                continue
            counts = self.count(Counter(words))
            if len(counts[0]):
                queries[i] = self.weigh(counts)
        for i, near in zip(queries, self.index.nearest_of_each(list(queries.values()), self.neighbours), strict=True):
            if near:
                found[i] = float(np.interp(self.vote(near), *self.curve)), [self.keys[e] for _, e in near[:3]]
        return found


EXAMPLE = pa.schema([("key", pa.int64()), ("toxic", pa.int32()), ("place", pa.int64()), ("digest", pa.binary()),
                     ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def example_table(rows: list[tuple[int, str, int, int]]) -> pa.Table:
    """The distinct words of labelled texts, given as (key, text, toxic, place), with their counts."""
    found = []
    for key, text, toxic, place in rows:
        own = words_of(text)
        counts = Counter(own)
        found.append({"key": key, "toxic": toxic, "place": place, "digest": digest(own), "words": list(counts), "counts": list(counts.values())})
    return pa.Table.from_pylist(found, EXAMPLE)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 sample_size: int = 6000, **settings) -> ToxicityModel:
    """Learn from at most `sample_size` rows of `labelled`, chosen by a hash of their text.

    Rows without text or label are left out.  Without any labelled row of one
    of the two kinds, every text gets the share of toxic labels as its score.
    `key` is a whole number that names an example as evidence.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield from example_table(list(zip(*(c.to_pylist() for c in part.columns), strict=True))).to_batches()

    rows = (labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
            .select(F.col(key).cast("long"), F.col(text), F.col(label).cast("int"), F.xxhash64(text)))
    counted = rows.mapInArrow(count, "key long, toxic int, place long, digest binary, words array<string>, counts array<long>")
    model = ToxicityModel(counted.orderBy("place", "toxic", "key").limit(sample_size).toArrow(), **settings)
    give_back_memory()
    return model


def with_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text",
                  score: str = "score", evidence: str | None = None) -> DataFrame:
    """Add the toxicity score of each row's whole text.

    A null text counts as empty.  Repeated rows get equal scores, and a column
    already named like the new one is replaced.  `evidence` names a second new
    column with the keys of the three nearest labelled examples.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            judged = [pair for part in parts(batch, TOGETHER) for pair in shared.value.scores(part.to_pylist())]
            yield pa.array([{"score": s, "evidence": e} for s, e in judged], kind)

    judged = F.arrow_udf(judge, "score double, evidence array<long>")
    result = texts.withColumn("_judged", judged(F.col(text))).withColumn(score, F.col("_judged.score"))
    if evidence:
        result = result.withColumn(evidence, F.col("_judged.evidence"))
    return result.drop("_judged")
