"""Packs tokenized documents into training windows with as little slack as possible.

Documents longer than a window fill whole windows first.  The rest is packed
by minimum bin slack: each window takes the longest piece at hand and, by a
subset-sum over the lengths of the others held as the bits of one number, those
that come closest to filling it.  If they don't fill it, one more piece is cut.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.tokens import TextEncoder
from tallyscope.llm.words import give_back_memory, parts

#: Pieces that a task holds while it looks for the best combination.
POOL = 8192
PACKED = "key {key}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to capacity, never over it."""
    reachable, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted((n for n, c in counts.items() if c and n <= capacity), reverse=True):
        steps.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            more = reachable | (reachable << length & within)
            if more == reachable:
                break
            reachable = more
        if reachable >> capacity:
            break
    total, taken = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


class WindowPacker:
    """Fills windows from a pool of pieces; a piece is (key, start, document's tokens, ids)."""

    def __init__(self, window: int):
        self.window = window
        self.pieces: dict[int, list[tuple]] = defaultdict(list)
        self.size = self.tokens = 0

    def add(self, piece: tuple) -> None:
        self.pieces[len(piece[3])].append(piece)
        self.size += 1
        self.tokens += len(piece[3])

    def take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.size -= 1
        self.tokens -= length
        return piece

    def fill(self) -> list[tuple]:
        """The pieces of one window: full, unless the pool holds less than a window."""
        chosen = [self.take(max(self.pieces))]
        room = self.window - len(chosen[0][3])
        for length, n in closest_fill({n: len(p) for n, p in self.pieces.items()}, room).items():
            chosen += [self.take(length) for _ in range(n)]
            room -= n * length
        if room and self.pieces:
            key, start, total, ids = self.take(max(self.pieces))
            chosen.append((key, start, total, ids[:room]))
            self.add((key, start + room, total, ids[room:]))
        return chosen


def power_of_two_runs(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Cut the pieces of a window that isn't full into sequences whose lengths are powers of two."""
    left = sum(len(p[3]) for p in pieces)
    run, room = [], 0
    for key, start, total, ids in pieces:
        while len(ids):
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
            part, ids = ids[:room], ids[room:]
            run.append((key, start, total, part))
            start, room, left = start + len(part), room - len(part), left - len(part)
            if not room:
                yield run
                run = []


def pack_documents(documents: DataFrame, vocabulary: str, end_id: int, window: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document, its length and token ids
    (little-endian unsigned 32-bit), the sequence it lies in and its offset there.

    `vocabulary` is the path of a tokenizer file and `end_id` closes every
    document, so that a null or empty text still gives one token.  Every
    sequence has `window` tokens, but for a few whose length is a power of two,
    and none needs padding.  Each task packs the documents of its partition;
    repeated rows are packed as often as they occur.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = TextEncoder(vocabulary, end_id), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 33

        def table(runs: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for run in runs:
                offset = 0
                for name, start, total, ids in run:
                    rows.append((name, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                sequence += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [kind] + [pa.int64()] * 5 + [pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for part in parts(batch):
                runs = []
                texts = encode(part.column(1).to_pylist())
                for name, ids in zip(part.column(0).to_pylist(), texts, strict=True):
                    whole = len(ids) // window * window
                    runs += [[(name, at, len(ids), ids[at:at + window])] for at in range(0, whole, window)]
                    if whole < len(ids):
                        packer.add((name, whole, len(ids), ids[whole:].copy()))
                while packer.size > POOL and packer.tokens >= window:
                    runs.append(packer.fill())
                yield table(runs)
        while packer.size:
            last = packer.tokens < 2 * window
            runs = [packer.fill()]
            if last and sum(len(p[3]) for p in runs[0]) < window:
                runs = list(power_of_two_runs(runs[0], window))
            yield table(runs)
        del encode, packer
        give_back_memory()

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    packed = rows.mapInArrow(pack, PACKED.format(key=documents.schema[key].dataType.simpleString()))
    return packed.withColumnRenamed("key", key)
