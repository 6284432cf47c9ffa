"""Log-probabilities of texts under a probabilistic suffix tree of words.

The tree's symbols are all words and the end of a text.  A context of preceding
words gets a state of its own if it occurs often enough and if what follows it
diverges from what follows its shorter suffix by more than chance explains.  Its
next-word distribution is smoothed with that of the suffix, at the root with the
word counts, in which all unseen words together count as one.

Each word of a text is sent, with the few words before it, to the task of the word
just before it.  All longer contexts end in that word too, so the task can learn
their part of the tree and score the words after them, and only sums by text come
back.  Frequent words travel as small numbers and pack well; all others first meet
in a task of their own, which counts them.  Runs are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.words import FACTORS, give_back_memory, lower_words, parts
from tallyscope.session import ensure_checkpoint_dir

#: The end of a text among the words, none of which is empty; it also stands before a text.
END_WORD = b""
HELD_WORDS = 300_000
#: Words of a group of texts, and those that a task scores at a time.
GROUP_WORDS = 500_000
TASK_WORDS = 1_000_000
#: Bits for a text's place in its group, and for a group's in its partition.
TEXT_BITS = 21
GROUP_BITS = 20
#: Rare words have no number but a hash from here on, and from the second on if they may be common enough for a context.
UNNUMBERED = np.uint64(1 << 62)
MAYBE_COMMON = np.uint64(1 << 63)
#: Kinds of rows between the steps.
TEXTS, RARE, FOLLOWERS, SUMS = range(4)
CODEC = pa.Codec("zstd", compression_level=1)
#: Bits of a filter, as a power of two; a fuller filter lets more rows into a join, which drops them.
FILTER_BITS = 27
PAGE_BITS = 15


def single(words: np.ndarray) -> np.ndarray:
    """Hashes of runs of one word; the start isn't 0, which is the hash of a text's end."""
    return extended(np.full(len(words), FACTORS[2]), words)


def extended(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of runs with one more word each."""
    mixed = (runs ^ (runs >> np.uint64(31))) * FACTORS[0] + words
    mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[1]
    return mixed ^ (mixed >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Python's hashes, which Spark's workers share as they all have the same PYTHONHASHSEED."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def table() -> pa.RecordBatch:
        runs = single(word_hashes(list(counts)))
        result = pa.record_batch({"run": runs.view(np.int64), "n": pa.array(list(counts.values()), pa.int64()),
                                  "ends": pa.array([w == END_WORD for w in counts])})
        counts.clear()
        return result

    for batch in batches:
        for part in parts(batch):
            for text in part.column(0).to_pylist():
                counts.update(lower_words(text))
            counts[END_WORD] += len(part)
            if len(counts) > HELD_WORDS:
                yield table()
    if counts:
        yield table()


def filter_of(runs: DataFrame) -> np.ndarray:
    """A bit for the last bits of each `run`; its size doesn't depend on their number."""
    pages = (runs.groupBy(F.expr(f"shiftright(run, {PAGE_BITS}) & {(1 << FILTER_BITS - PAGE_BITS) - 1}").alias("page"))
             .agg(F.expr(f"bitmap_construct_agg(run & {(1 << PAGE_BITS) - 1})").alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS - PAGE_BITS, 1 << PAGE_BITS - 3), np.uint8)
    for page in pages:
        bits[page.page] = np.frombuffer(page.bits, np.uint8)
    return bits.reshape(-1)


def may_hold(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    at = (runs & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def log_base(count, tokens: int, distinct: int):
    """log10 probability of a word seen so often, without any context; also for columns."""
    value = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
    return F.log10(value) if isinstance(value, Column) else np.log10(value)


def packed(columns: list[np.ndarray]) -> dict:
    """Columns of 64 bits, compressed byte by byte: high bytes that are alike take hardly any room."""
    table = np.stack([c.view(np.uint64) for c in columns])
    planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return {"size": table.shape[1], "data": CODEC.compress(planes.tobytes(), asbytes=True)}


def unpacked(row: dict, columns: int) -> np.ndarray:
    planes = np.frombuffer(CODEC.decompress(row["data"], columns * 8 * row["size"]), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, -1).transpose(0, 2, 1)).view(np.uint64)[..., 0]


def _batch(rows: list[dict], keys: pa.DataType) -> pa.RecordBatch:
    """Rows of any kind; only sums that come with their texts' keys have these."""
    own = [r.get("keys") for r in rows]
    lists = [pa.nulls(1, keys) if k is None else pa.ListArray.from_arrays(pa.array([0, len(k)], pa.int32()), k).cast(keys) for k in own]
    columns = {name: pa.array([r.get(name, 0) for r in rows], kind)
               for name, kind in (("target", pa.int32()), ("kind", pa.int32()), ("origin", pa.int64()), ("size", pa.int64()), ("data", pa.binary()))}
    return pa.record_batch(columns | {"keys": pa.concat_arrays(lists)})


def _dealt(kind: int, by: np.ndarray, targets: int, columns: list[np.ndarray]) -> Iterator[dict]:
    """Occurrences of words for each task that takes a share of them, those of a context side by side."""
    mixed = extended(by, by)
    target = mixed % np.uint64(targets)
    order = np.argsort((target << np.uint64(40)) | (mixed >> np.uint64(24)), kind="stable")
    ends = np.searchsorted(target[order], np.arange(targets + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(ends)):
        own = order[ends[k]:ends[k + 1]]
        yield {"target": int(k), "kind": kind} | packed([c[own] for c in columns])


def _sums(text: np.ndarray, *values: np.ndarray, keys: pa.Array | None = None) -> Iterator[dict]:
    """For each group of texts the sums of tokens, known tokens, base score and score of each text."""
    texts, at = np.unique(text >> np.uint64(1), return_inverse=True)
    sums = [np.bincount(at, v, len(texts)) for v in values]
    origin = (texts >> np.uint64(TEXT_BITS)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, origin[1:] != origin[:-1]][:len(origin)])
    for low, high in zip(starts, np.r_[starts[1:], len(origin)], strict=True):
        yield {"kind": SUMS, "origin": int(origin[low]), "keys": keys} | packed([texts[low:high], *(v[low:high] for v in sums)])


def contexts_of(words: np.ndarray, text: np.ndarray, depth: int, common: int) -> list[np.ndarray]:
    """The words before each word, nearest first; 0 from the first that is too rare for a context or before the text."""
    usable = np.where((words <= common) | (words >= MAYBE_COMMON), words, 0)
    found: list[np.ndarray] = []
    for k in range(1, depth + 1):
        earlier = np.zeros_like(words)
        earlier[k:] = np.where(text[k:] == text[:-k], usable[:-k], 0)
        found.append(np.where(found[-1] > 0, earlier, 0) if found else earlier)
    return found


def _number_words(shared: Broadcast, depth: int, targets: int):
    """Texts as numbers of words, and apart from them each occurrence of a word without a number."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, numbers, _, common, bits = shared.value
        held: list[tuple] = []
        origin = 0

        def rows() -> pa.RecordBatch:
            words, sizes, out = (np.concatenate([h[i] for h in held]) for i in range(3))
            keys = pa.concat_arrays([h[3] for h in held])
            held.clear()
            ids = (np.uint64(origin << TEXT_BITS) + np.arange(len(sizes), dtype=np.uint64)) * np.uint64(2) + out.astype(np.uint64)
            text = np.repeat(ids, sizes)
            rare = np.flatnonzero((words >= UNNUMBERED) & np.r_[False, text[1:] == text[:-1]])
            before = contexts_of(words, text, depth, common)
            alone = np.where((words >= UNNUMBERED) & (words < MAYBE_COMMON), UNNUMBERED, words)  # says no more here than that it is rare
            made = [{"target": origin % targets, "kind": TEXTS, "keys": keys} | packed([alone, text])]
            made += _dealt(RARE, words[rare], targets, [c[rare] for c in (words, text, *before)])
            return _batch(made, pa.list_(keys.type))

        for batch in batches:
            for part in parts(batch):
                if not held:
                    # Groups of texts are numbered by partition, and within it by their order.
                    origin = (origin + 1) if origin else (TaskContext.get().partitionId() << GROUP_BITS) + 1
                texts = [lower_words(t) for t in part.column(2).to_pylist()]
                runs = single(word_hashes(list(chain.from_iterable([END_WORD, *own, END_WORD] for own in texts))))
                at = np.minimum(np.searchsorted(frequent, runs), max(len(frequent) - 1, 0))
                known = frequent[at] == runs if len(frequent) else np.zeros(len(runs), bool)
                other = (runs >> np.uint64(2)) | np.where(may_hold(bits, runs), MAYBE_COMMON, UNNUMBERED)
                words = np.where(known, numbers[at], other) if len(frequent) else other
                held.append((words, np.array([len(t) + 2 for t in texts]), part.column(1).to_numpy(zero_copy_only=False), part.column(0)))
                if sum(len(h[0]) for h in held) > GROUP_WORDS:
                    yield rows()
        if held:
            yield rows()
        give_back_memory()
    return number


def _count_rare(shared: Broadcast, depth: int, targets: int, tokens: int, distinct: int):
    """Scores by word counts; and each occurrence of a word, with its count, for the task of the word before it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, counts, common, _ = shared.value
        rare, keys = [], None

        def followers(words, text, n, before) -> list[dict]:
            inside = np.flatnonzero(before[0] > 0)
            return list(_dealt(FOLLOWERS, before[0][inside], targets, [c[inside] for c in (words, text, n, *before)]))

        def values(n, before) -> tuple[np.ndarray, ...]:
            base = log_base(n, tokens, distinct)
            return np.ones(len(n)), n > 0, base, np.where(before[0] > 0, 0.0, base)

        for batch in batches:
            keys = batch.schema.field("keys").type
            for i, row in enumerate(batch.select(["target", "kind", "size", "data"]).to_pylist()):
                if row["kind"] == RARE:
                    rare.append(row)
                    continue
                words, text = unpacked(row, 2)
                before = contexts_of(words, text, depth, common)
                inner = np.r_[False, text[1:] == text[:-1]]
                numbered = np.flatnonzero(inner & (words < UNNUMBERED))
                near = [b[numbered] for b in before]
                made = followers(words[numbered], text[numbered], np.zeros(len(numbered), np.uint64), near)
                # Each text has a first place, which stands for no token, so that none is missing here.
                sums = np.zeros((4, len(words)))
                sums[:, numbered] = values(counts[words[numbered].astype(np.int64)], near)
                made += _sums(text, *sums, keys=batch.column("keys")[i].values)
                yield _batch(made, keys)
        if rare:
            words, text, *before = np.concatenate([unpacked(r, depth + 2) for r in rare], axis=1)
            _, at = distinct_of(words)
            n = np.bincount(at, text & np.uint64(1) == 0)[at]
            # From here on these words have numbers too, which no other task gives.
            words = (len(counts) + at * targets + rare[0]["target"]).astype(np.uint64)
            yield _batch([*followers(words, text, n.astype(np.uint64), before), *_sums(text, *values(n, before))], keys)
    return count


def distinct_of(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct run, in ascending order of the runs, and for every run which of them it is."""
    order = np.argsort(runs)
    ordered = runs[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(runs)]
    at = np.empty(len(runs), np.int64)
    at[order] = np.cumsum(new) - 1
    return order[new], at


def grown(runs: np.ndarray, contexts: np.ndarray, p: np.ndarray, n: np.ndarray, min_count: int,
          smoothing: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A place of each distinct run, the probability of its last word after its context, whether the context is common;
    and for every run which of the distinct ones it is.

    `p` is that probability after the context's suffix, and `n` counts the run in training; runs may repeat."""
    first, at = distinct_of(runs)
    n, p = np.bincount(at, n, len(first)), p[first]
    _, own = distinct_of(contexts[first])
    total = np.bincount(own, n)
    gain = np.bincount(own, n * (np.log(np.maximum(n, 1)) - np.log(p)))
    log_total = np.log(np.maximum(total, 1))
    common = total >= min_count
    state = common & (gain - total * log_total > 0.5 * np.bincount(own, n > 0) * log_total)
    return first, np.where(state[own], (n + smoothing * p) / (total[own] + smoothing), p), common[own], at


def _score_followers(shared: Broadcast, depth: int, tokens: int, distinct: int, min_count: int, smoothing: float):
    """Learns the part of the tree whose contexts end in this task's words, and scores the words after them."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value[2]
        blocks, keys = [], None
        for batch in batches:
            keys = batch.schema.field("keys").type
            kinds = batch.column("kind").to_numpy()
            yield batch.filter(pa.array(kinds == SUMS))
            blocks += batch.select(["size", "data"]).filter(pa.array(kinds == FOLLOWERS)).to_pylist()
        parts_of_words = -(-sum(b["size"] for b in blocks) // TASK_WORDS)

        def taken(block: dict, part: int) -> np.ndarray:
            columns = unpacked(block, depth + 3)
            return columns[:, extended(columns[3], columns[3]) // np.uint64(1 << 16) % np.uint64(parts_of_words) == part] if parts_of_words > 1 else columns

        def first_runs(columns: np.ndarray) -> tuple[np.ndarray, ...]:
            words, text, n, nearest = columns[:4]
            n = np.where(words < len(counts), counts[np.minimum(words, len(counts) - 1).astype(np.int64)], n)
            return extended(nearest, words), nearest, 10 ** log_base(n, tokens, distinct), text & np.uint64(1) == 0

        for part in range(parts_of_words):
            total = sum(taken(block, part).shape[1] for block in blocks)
            pieces = -(-total // (2 * TASK_WORDS))
            if pieces > 1:  # a very frequent word's occurrences are split by the word before it, but count together
                met = []
                for block in blocks:
                    runs, contexts, p, n = first_runs(taken(block, part))
                    first, at = distinct_of(runs)
                    met.append((runs[first], contexts[first], p[first], np.bincount(at, n, len(first))))
                runs, contexts, p, n = (np.concatenate(c) for c in zip(*met, strict=True))
                met.clear()
                first, after_one, common_one, _ = grown(runs, contexts, p, n, min_count, smoothing)
                runs = runs[first]
            for piece in range(pieces):
                columns, size = np.empty((depth + 3, total), np.uint64), 0
                for block in blocks:
                    own = taken(block, part)
                    if pieces > 1:
                        own = own[:, extended(own[3], own[min(4, depth + 2)]) % np.uint64(pieces) == piece]
                    columns[:, size:size + own.shape[1]] = own
                    size += own.shape[1]
                columns = columns[:, :size]
                words, text, _, context, *before = columns
                if pieces > 1:
                    at = np.searchsorted(runs, extended(context, words))
                    p, left = after_one[at], np.flatnonzero(common_one[at])
                else:
                    _, after, common, at = grown(*first_runs(columns), min_count, smoothing)
                    p, left = after[at], np.flatnonzero(common[at])
                for earlier in before:
                    left = left[earlier[left] > 0]
                    context[left] = extended(context[left], earlier[left])
                    _, after, common, at = grown(extended(context[left], words[left]), context[left], p[left],
                                                 text[left] & np.uint64(1) == 0, min_count, smoothing)
                    p[left] = after[at]
                    left = left[common[at]]
                none = np.zeros(len(p))
                yield _batch(list(_sums(text, none, none, none, np.log10(p))), keys)
        columns = own = words = text = context = before = p = left = at = none = None  # else they stay until the task ends
        give_back_memory()
    return score


def _text_sums(table: pa.Table) -> pa.Table:
    """One row for each text of a group."""
    keys = next(k for k in table.column("keys") if k.is_valid).values
    sums = np.zeros((4, len(keys)))
    for row in table.select(["size", "data"]).to_pylist():
        texts, *values = unpacked(row, 5)
        sums[:, (texts & np.uint64((1 << TEXT_BITS) - 1)).astype(np.int64)] += np.stack(values).view(np.float64)
    return pa.table({"key": keys, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3]})


def score_texts(texts: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out",
                depth: int = 3, min_count: int = 20, frequent_share: float = 1e-6, smoothing: float = 20.0) -> DataFrame:
    """Score every text with a tree learnt from those that aren't held out.

    Per row: the key, `held_out`, `n_tokens` (words and the end), `n_known`
    (seen in training), `train_tokens`, `base_score` (log10 probability by word
    counts alone) and `score` (by the tree).  A null or empty text is only an
    end; repeated rows are scored each; a null `held_out` counts as false.

    Contexts need `min_count` occurrences, however large the table is.  The most
    frequent words, at most 1 / frequent_share of them, are sent to every task.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    rows = texts.select(F.struct(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out")).alias("key"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    words = (rows.where("not held_out").select("text").mapInArrow(count_words, "run long, n long, ends boolean")
             .groupBy("run").agg(F.sum("n").alias("n")).checkpoint())
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least, room = max(math.ceil(frequent_share * tokens), 1), 1 / frequent_share
    rarer = words.where(F.col("n") < least).groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
    room -= words.where(F.col("n") >= least).count()
    for row in rarer:
        room -= row.words
        if room < 0:
            break
        least = row.n
    often = words.where(F.col("n") >= least).select("run", "n").toArrow()
    runs, counts = often["run"].to_numpy().view(np.uint64), often["n"].to_numpy()
    numbers = np.empty(len(runs), np.uint64)
    numbers[np.lexsort((runs, -counts))] = np.arange(1, len(runs) + 1)
    order = np.argsort(runs)
    bits = filter_of(words.where((F.col("n") >= min_count) & (F.col("n") < least)))
    shared = spark.sparkContext.broadcast((runs[order], numbers[order], np.r_[0.0, -np.sort(-counts)], np.uint64((counts >= min_count).sum()), bits))
    targets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema["key"].dataType.simpleString()
    row = f"target int, kind int, origin long, size long, data binary, keys array<{kind}>"
    numbered = rows.mapInArrow(_number_words(shared, depth, targets), row).repartitionById(targets, F.col("target"))
    counted = numbered.mapInArrow(_count_rare(shared, depth, targets, tokens, distinct), row).repartitionById(targets, F.col("target"))
    scored = counted.mapInArrow(_score_followers(shared, depth, tokens, distinct, min_count, smoothing), row)
    sums = scored.select("origin", "size", "data", "keys").groupBy("origin").applyInArrow(
        _text_sums, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return sums.select(F.col("key.key").alias(key), F.col("key.held_out").alias("held_out"), "n_tokens", "n_known",
                       F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
