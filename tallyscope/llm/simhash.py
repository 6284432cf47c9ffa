"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Texts whose fingerprints are equal form one class.  Different fingerprints are
brought together where they agree on two of several bit blocks, which any pair
within the radius must, and are then compared bit plane by bit plane: one
machine word holds the same bit of 64 fingerprints, and carry-save counters add
up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.components import connected_components
from tallyscope.llm.words import lower_words
from tallyscope.session import ensure_checkpoint_dir

BITS = 64
LOW_BITS = np.uint64(0x0101010101010101)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)
#: Fingerprints that are compared with each other in one piece of work.
CELL = 512


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """Bits set in more than half of the XXH64 hashes of the text's word shingles."""
    words = lower_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, seed)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip((ends - lengths).tolist(), ends[shingle - 1:].tolist(), strict=False)
    hashes = np.array([digest(line[a:b], seed) for a, b in spans], dtype=np.uint64)
    # Eight counters of one byte in each word, emptied before they can run over.
    runs = np.arange(0, len(hashes), 255)
    lanes = np.stack([np.add.reduceat((hashes >> np.uint64(s)) & LOW_BITS, runs) for s in range(8)])
    counts = lanes.view(np.uint8).reshape(8, len(runs), 8).sum(axis=1, dtype=np.int64)
    majority = (2 * counts > len(hashes)).T  # one row per byte
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def with_fingerprint(texts: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Add `fingerprint` (long, the 64 bits as a signed number); null and empty texts get zero."""
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    made = F.arrow_udf(compute, "long")
    return texts.withColumn("fingerprint", made(F.col(text)))


def close_pairs(cells: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of fingerprints of the same cell that differ in at most `radius` bits.

    `cells` is sorted.  Each cell starts a new 64-lane word.
    """
    n = len(prints)
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[first, n])
    n_words = -(-sizes // 64)
    word_base = np.cumsum(n_words) - n_words
    within = np.arange(n) - np.repeat(first, sizes)
    lane = np.repeat(word_base, sizes) * 64 + within
    row_at = np.full(int(n_words.sum()) * 64, -1, dtype=np.int64)
    row_at[lane] = np.arange(n)
    laid = np.zeros(len(row_at), dtype=np.uint64)
    laid[lane] = prints

    def plane(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, bitorder="little").view(np.uint64)

    # Every row meets its own word and the later ones of its cell.
    meets = np.repeat(n_words, sizes) - within // 64
    row = np.repeat(np.arange(n), meets)
    word = lane[row] // 64 + np.arange(len(row)) - np.repeat(np.cumsum(meets) - meets, meets)
    later = np.where(word == lane[row] // 64, (ALL << (lane[row] % 64).astype(np.uint64)) << ONE, ALL)
    open_ = plane(row_at >= 0)[word] & later
    counters = [np.zeros(len(row), dtype=np.uint64) for _ in range(radius.bit_length())]
    for bit in range(BITS):
        bits = plane((laid >> np.uint64(bit)) & ONE != 0)
        carry = bits[word] ^ (np.uint64(0) - ((prints[row] >> np.uint64(bit)) & ONE))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        open_ &= ~carry
        if bit % 8 == 7:
            above, equal = np.zeros(len(row), dtype=np.uint64), np.full(len(row), ALL)
            for k in reversed(range(len(counters))):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    above |= equal & counters[k]
                    equal &= ~counters[k]
            open_ &= ~above
            left = open_ != 0
            row, word, open_ = row[left], word[left], open_[left]
            counters = [c[left] for c in counters]
            if not len(row):
                break
    hit, at = np.nonzero(np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[hit], row_at[word[hit] * 64 + at]


def spanning_links(cells: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For every fingerprint one that it is connected to within its cell, itself if it has none."""
    a, b = close_pairs(cells, prints, radius)
    label = np.arange(len(prints))
    while len(a):
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return prints[label]


def _link_cells(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            other = spanning_links(cells, prints, radius)
            new = other != prints
            return pa.record_batch({"a": prints[new].view(np.int64), "b": other[new].view(np.int64)})

        cells, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cells = np.r_[cells, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            while len(cells) > 4 * CELL:  # whole cells only; the last one may go on in the next batch
                end = int(np.searchsorted(cells, cells[4 * CELL], "left")) or int(np.searchsorted(cells, cells[0], "right"))
                if end == len(cells):
                    break
                yield flush(cells[:end], prints[:end])
                cells, prints = cells[end:], prints[end:]
        if len(cells):
            yield flush(cells, prints)
    return link


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which lie within `radius` bits.

    The bits are cut into radius + 2 blocks, of which two at least are equal in
    such a pair, so every two blocks give a key.  Keys held by many
    fingerprints are cut into cells in which every two parts of the key meet.
    Links that others imply are left out; groups aren't expanded into pairs.
    """
    blocks = radius + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    value = F.col("fingerprint")

    def block(k: int):
        return F.shiftrightunsigned(value, edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))

    keys = [F.xxhash64(F.lit(i), block(j), block(k)) for i, (j, k) in enumerate(combinations(range(blocks), 2))]
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / F.lit(CELL)).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    cells = (keyed.join(shared, "key").withColumn("parts", parts).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                     "fingerprint"))
    return (cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
            .mapInArrow(_link_cells(radius), "a long, b long").distinct())


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """(key, fingerprint, component) per row: component is the smallest key among all texts
    that chains of near-duplicates connect with it.

    Null and empty texts share the fingerprint zero.  Repeated rows stay, each
    with the same result; rows without a key take part but can't name a group.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    rows = with_fingerprint(texts.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingle)
    rows = rows.drop("text").checkpoint()
    classes = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    roots = connected_components(fingerprint_links(classes, radius)).withColumnRenamed("node", "fingerprint")
    linked = roots.join(classes, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("least").alias("component"))
    named = (classes.join(roots.join(groups, "root").drop("root"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("component", "least").alias("component")))
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")
