"""Removes passages that an earlier document already holds.

A passage is a window of so many words.  Each window of a text picks the phrase
in it whose hash is smallest, so that equal windows pick the same phrase, and the
phrases that several documents picked are the repeated ones.  Documents without
any are done.  The others are dealt into shards of a bounded size.  Each shard
compiles the repeated phrases of its documents into an Aho-Corasick automaton and
streams these documents through it.  The windows around the phrases found are then compared
across all shards, which confirms the passages and names the first document of
each, and every later occurrence is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.language_model import filter_of, may_hold
from tallyscope.llm.words import parts, shingle_hashes, words
from tallyscope.session import ensure_checkpoint_dir

#: Words of a phrase; shorter ones would recur by chance.
PHRASE = 8
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 2 ** 64)
#: Stands for a missing key, which comes after all others.
NO_KEY = 2 ** 63 - 1


def sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each `span` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def chosen_phrases(own: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases that the windows of a text pick, and a place of each."""
    if len(own) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = min(PHRASE, window)
    values, first = np.unique(hashes := shingle_hashes(own, size), return_index=True)
    least = np.unique(sliding_least(hashes, window - size + 1))
    return least, first[np.searchsorted(values, least)]


def window_hashes(own: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each window of a text, of 64 and 31 bits, that tell different windows apart."""
    n = len(own)
    if n < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    each = np.fromiter(map(hash, own), np.int64, n).view(np.uint64)
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, step, np.uint64)]) for step in (STEP, STEP_BACK))

    def rolled(values: np.ndarray) -> np.ndarray:
        sums = np.r_[np.uint64(0), np.cumsum(values * up)]
        return (sums[window:] - sums[:-window]) * down[:n - window + 1]

    return rolled(each), (rolled((each ^ (each >> np.uint64(31))) * np.uint64(STEP)) >> np.uint64(33)).astype(np.int32)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in a span; spans are cut off at both sides."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(ends, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def _choose(window: int):
    """The phrases picked in a part of the texts, each with its first and last document there."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                runs = [chosen_phrases(words(t), window)[0] for t in part.column(1).to_pylist()]
                keys = np.repeat(part.column(0).to_numpy(), [len(r) for r in runs])
                yield pa.record_batch({"run": np.concatenate(runs).view(np.int64), "key": keys})
    return choose


def _may_repeat(bits: Broadcast, window: int):
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([bool(may_hold(bits.value, chosen_phrases(words(t), window)[0]).any())
                            for part in parts(batch) for t in part.to_pylist()], pa.bool_())
    return judge


class PhraseAutomaton:
    """Finds repeated phrases in a text."""

    def __init__(self, phrases: set[bytes]):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases:
            self.automaton.add_word(f" {phrase.decode()} ")
        if phrases:
            self.automaton.make_automaton()

    def last_words(self, own: list[bytes]) -> np.ndarray:
        """The place of the last word of each phrase found."""
        if not len(self.automaton):
            return np.zeros(0, np.int64)
        line = b" ".join(own).decode()
        ends = np.cumsum(np.fromiter(map(len, line.split(" ")), np.int64, len(own)) + 1)
        return np.searchsorted(ends, np.array([end for end, _ in self.automaton.iter(f" {line} ")], np.int64))


def _locate(bits: Broadcast, window: int):
    """The distinct windows of a shard that hold a repeated phrase, each with its first and last document."""
    size = min(PHRASE, window)

    def locate(documents: pa.Table) -> pa.Table:
        phrases = set()
        for text in documents["text"]:
            own = words(text.as_py())
            runs, places = chosen_phrases(own, window)
            phrases.update(b" ".join(own[i:i + size]) for i in places[may_hold(bits.value, runs)].tolist())
        find, found = PhraseAutomaton(phrases), []
        for key, text in zip(documents["key"].to_pylist(), documents["text"], strict=True):
            own = words(text.as_py())
            last = find.last_words(own)
            runs, checks = window_hashes(own, window)
            near = covered(last - window + 1, last - size + 2, len(runs))
            found.append((runs[near], checks[near], np.full(near.sum(), key, np.int64)))
        runs, checks, keys = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((keys, checks, runs))
        runs, checks, keys = runs[order], checks[order], keys[order]
        first = np.r_[True, (runs[1:] != runs[:-1]) | (checks[1:] != checks[:-1])][:len(runs)]
        last = np.r_[first[1:], True][:len(runs)]
        return pa.table({"shard": pa.repeat(documents["shard"][0], int(first.sum())), "run": runs[first].view(np.int64),
                         "check": checks[first], "low": keys[first], "high": keys[last]})
    return locate


def _cut(window: int):
    """Each document of a shard without the windows that an earlier one holds."""
    def cut(documents: pa.Table, repeated: pa.Table) -> pa.Table:
        runs, checks, owners = (repeated[c].to_numpy() for c in ("run", "check", "owner"))
        order = np.argsort(runs.view(np.uint64), kind="stable")
        runs, checks, owners = runs[order].view(np.uint64), checks[order], owners[order]
        equal = int(np.unique(runs, return_counts=True)[1].max()) if len(runs) else 0
        sizes, removed, texts = [], [], []
        for key, text in zip(documents["key"].to_pylist(), documents["text"], strict=True):
            own = words(text.as_py())
            run, check = window_hashes(own, window)
            at, gone = np.searchsorted(runs, run), np.zeros(len(run), bool)
            for step in range(equal):
                place = np.minimum(at + step, len(runs) - 1)
                gone |= (runs[place] == run) & (checks[place] == check) & (owners[place] < key)
            starts = np.flatnonzero(gone)
            out = covered(starts, starts + window, len(own))
            sizes.append(len(own))
            removed.append(int(out.sum()))
            texts.append(b" ".join(w for w, o in zip(own, out.tolist(), strict=True) if not o) if removed[-1] else b" ".join(own))
        return pa.table({"key": documents["key"], "n_words": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})
    return cut


def without_repeats(texts: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50,
                    shard_characters: int = 4_000_000) -> DataFrame:
    """(key, n_words, n_removed, text) of every row, with the words left joined by one space.

    A word goes if a run of `window` words around it also occurs in a row with a
    smaller key, which is a whole number.  Rows without a key come after all
    others.  Rows with equal keys, repeated ones among them, don't remove each
    other's words.  A null text counts as empty, and texts under `window` words
    stay as they are.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    named = texts.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    size = named.agg(F.sum(F.length("text").cast("decimal(38,0)"))).first()[0] or 0
    shards = int(size) // shard_characters + 1
    rows = named.select(F.pmod(F.xxhash64("key", "text"), F.lit(shards)).alias("shard"), "key", "text")
    picked = rows.select("key", "text").mapInArrow(_choose(window), "run long, key long")
    repeated = picked.groupBy("run").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    bits = spark.sparkContext.broadcast(filter_of(repeated))
    judged = rows.withColumn("open", F.arrow_udf(_may_repeat(bits, window), "boolean")("text"))
    opened = judged.where("open").select("shard", "key", "text").checkpoint()
    met = opened.groupBy("shard").applyInArrow(_locate(bits, window), "shard long, run long, check int, low long, high long")
    # A window has one row for each shard at most, however many documents hold it.
    owned = (met.repartition("run").groupBy("run", "check").agg(F.min("low").alias("owner"), F.collect_list(F.struct("shard", "high")).alias("shards"))
             .select("run", "check", "owner", F.explode(F.filter("shards", lambda s: s["high"] > F.col("owner"))).alias("in"))
             .select("in.shard", "run", "check", "owner"))
    result = "key long, n_words long, n_removed long, text string"
    changed = opened.groupBy("shard").cogroup(owned.groupBy("shard")).applyInArrow(_cut(window), result)

    def join_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                split = [words(t) for t in part.column(1).to_pylist()]
                yield pa.record_batch({"key": part.column(0), "n_words": pa.array(map(len, split), pa.int64()),
                                       "n_removed": np.zeros(len(split), np.int64), "text": pa.array(map(b" ".join, split), pa.string())})

    whole = judged.where("not open").select("key", "text").mapInArrow(join_words, result)
    return whole.unionAll(changed).select(F.nullif("key", F.lit(NO_KEY)).alias(key), "n_words", "n_removed", F.col("text").alias(text))
