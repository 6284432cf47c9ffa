"""Finds benchmark items inside documents, however long the documents are.

Items are partitioned by their number of word shingles.  Each partition keeps
as MinHash sketch so many of an item's smallest shingle hashes that a document
which contains the wanted share of the item must contain one of them.  Only
documents that hit a sketch are verified, by comparing the shingles word for
word.  Long documents cost no recall, as items are never compared with a
document's own sketch.  Items shorter than a shingle must occur whole.  Characters
of scripts without spaces between words count as a word each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.words import plain_words, shingle_hashes

FILTER_BITS = 20
#: Thai to Khmer, kana, Chinese characters and their supplements.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def search_words(text: str | None) -> list[bytes]:
    """`plain_words`, with a word for each character of scripts that don't separate words."""
    return plain_words(text if text is None or text.isascii() else UNSPACED.sub(r" \1 ", text))


class ItemSearch:
    """Exact containment search for a bounded block of short items."""

    def __init__(self, items: list[list[bytes]], containment: float, size: int):
        self.items, self.containment, self.size = items, containment, size
        hashes, owners = [], []
        self.short: dict[int, dict[tuple[bytes, ...], list[int]]] = {}  # by number of words, then by these
        for number, words in enumerate(items):
            if 0 < len(words) < size:
                self.short.setdefault(len(words), {}).setdefault(tuple(words), []).append(number)
            own = np.unique(shingle_hashes(words, size))
            if not len(own):
                continue
            largest = 2 ** len(own).bit_length() - 1  # of the item's size partition
            sketch = int((1 - containment) * largest + 1e-9) + 1
            hashes.append(own[:sketch])
            owners += [number] * len(hashes[-1])
        found = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(found, kind="stable")
        self.hashes, self.owners = found[order], np.array(owners, dtype=np.int64)[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def __call__(self, text: str | None) -> list[tuple[int, float]]:
        """(item, share of its shingles that the text holds) of every item at or over the wanted share."""
        words = search_words(text)
        hashes = shingle_hashes(words, self.size)
        near = np.unique(hashes[self.filter[hashes >> np.uint64(64 - FILTER_BITS)]])
        left, right = np.searchsorted(self.hashes, near, "left"), np.searchsorted(self.hashes, near, "right")
        candidates = {int(o) for a, b in zip(left, right, strict=True) if b > a for o in self.owners[a:b]}
        found = [(number, 1.0) for length, items in self.short.items()
                 for run in items.keys() & set(zip(*(words[i:] for i in range(length)), strict=False)) for number in items[run]]
        if candidates:
            held = {tuple(words[i:i + self.size]) for i in range(len(hashes))}
        for number in sorted(candidates):
            item = self.items[number]
            own = {tuple(item[i:i + self.size]) for i in range(len(item) - self.size + 1)}
            share = len(own & held) / len(own)
            if share >= self.containment:
                found.append((number, share))
        return sorted(found)


def _searcher(items: Broadcast, containment: float, size: int):
    kind = pa.list_(pa.struct([("position", pa.int64()), ("containment", pa.float64())]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = ItemSearch(items.value, containment, size)
        for batch in batches:
            yield pa.array([[{"position": p, "containment": c} for p, c in find(t.as_py())] for t in batch], kind)
    return search


def _item_blocks(items: DataFrame, item_key: str, item_text: str, block_characters: int) -> Iterator[list]:
    """The distinct item texts, each with its keys, in blocks of about so many characters."""
    known = (items.where(F.col(item_text).isNotNull()).groupBy(F.col(item_text).alias("text"))
             .agg(F.collect_list(F.struct(F.col(item_key).alias("item"))).alias("items")))
    total = known.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_characters))
    for number in range(n_blocks):
        yield known.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == number).collect()


def _found(spark: SparkSession, block: list, text: str, containment: float, shingle: int) -> Column:
    shared = spark.sparkContext.broadcast([search_words(row["text"]) for row in block])
    return F.arrow_udf(_searcher(shared, containment, shingle), "array<struct<position:long,containment:double>>")(F.col(text))


def contained_items(documents: DataFrame, items: DataFrame, document_key: str = "doc_id", text: str = "text",
                    item_key: str = "item_id", item_text: str = "text", containment: float = 0.8,
                    shingle: int = 5, block_characters: int = 20_000_000) -> DataFrame:
    """(item, document, containment) wherever a document holds that share of an item's word shingles.

    The key columns keep their names.  The items are searched for in blocks of
    about `block_characters`, one pass over the documents for each, so that
    what is sent to the executors stays bounded.  Null texts and items without a
    word match nothing.  Repeated rows are reported as often as they occur.
    """
    spark = documents.sparkSession
    result = None
    for block in _item_blocks(items, item_key, item_text, block_characters):
        keys = spark.createDataFrame([(i, k["item"]) for i, row in enumerate(block) for k in row["items"]],
                                     f"position long, item {items.schema[item_key].dataType.simpleString()}")
        found = (documents.select(F.col(document_key).alias("document"), _found(spark, block, text, containment, shingle).alias("hits"))
                 .select("document", F.inline("hits")).join(F.broadcast(keys), "position")
                 .select(F.col("item").alias(item_key), F.col("document").alias(document_key), "containment"))
        result = found if result is None else result.union(found)
    return result


def without_items(documents: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                  containment: float = 0.8, shingle: int = 5, block_characters: int = 20_000_000) -> DataFrame:
    """The documents that hold no item, as `contained_items` finds them; null texts stay."""
    for block in _item_blocks(items, item_key, item_text, block_characters):
        documents = documents.where(F.size(_found(documents.sparkSession, block, text, containment, shingle)) == 0)
    return documents
