"""How far the sources of a corpus differ in the words they use.

Within each language, a source is described by the smoothed shares of all common
terms.  Two sources differ by the sum of the absolute differences of their shares.
Most terms are absent from most sources, so the sum starts from what two sources
without any term would have, and is corrected for the terms that occur.

The corrections come from a frequent-pattern tree.  A term's row lists its counts
by source; rows that begin alike share a path.  A node corrects the pairs of its
source with the sources above it once for all terms that pass through it.  Sorted
rows visit the tree in order, so only the path to the current row is held.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.llm.words import LOWER, parts
from tallyscope.session import ensure_checkpoint_dir

NOT_LETTERS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters)
TERM_BYTES = LOWER.translate(bytes.maketrans(NOT_LETTERS, b" " * len(NOT_LETTERS)))
HELD_TERMS = 400_000
HELD_SUMS = 4_000_000
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, which all characters beyond ASCII count as, with A-Z lower-cased."""
    return text.encode().translate(TERM_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and term the texts that have it, and its occurrences by source."""
    held: dict[str, dict[str, tuple[Counter, Counter]]] = {}

    def tables() -> Iterator[pa.RecordBatch]:
        for lang, sources in held.items():
            found = pa.concat_tables([pa.table({
                "term": pa.array(list(counts), pa.string()), "source": pa.repeat(source, len(counts)),
                "n": pa.array(list(counts.values()), pa.int64()), "texts": pa.array([texts[t] for t in counts], pa.int64())})
                for source, (counts, texts) in sources.items()])
            found = found.group_by("term", use_threads=False).aggregate([("texts", "sum"), ("source", "list"), ("n", "list")])
            found = found.rename_columns(["term", "texts", "sources", "counts"])
            yield from found.add_column(0, "lang", pa.repeat(lang, len(found))).to_batches(max_chunksize=50_000)
        held.clear()

    for batch in batches:
        for part in parts(batch):
            for lang, source, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                counts, texts = held.setdefault(lang, {}).setdefault(source, (Counter(), Counter()))
                terms = terms_of(text)
                counts.update(terms)
                texts.update(set(terms))
            if sum(len(counts) for own in held.values() for counts, _ in own.values()) > HELD_TERMS:
                yield from tables()
    yield from tables()


class SourceShares:
    """The sources of one language, with the share that a count has in each."""

    def __init__(self, sources: list[tuple[str, int]], n_terms: int, smoothing: int):
        """sources: name and number of occurrences of common terms."""
        self.names = [name for name, _ in sources]
        self.number = {name: i for i, name in enumerate(self.names)}
        self.smoothing, self.totals = smoothing, [total + smoothing * n_terms for _, total in sources]
        self.absent = np.array([self.share(i, 0) for i in range(len(sources))], np.int64)

    def share(self, source: int, count: int) -> int:
        return 1 + UNIT * (count + self.smoothing) // self.totals[source]


class PatternTree:
    """Corrections to the differences of all pairs of sources, from term rows given in sorted order."""

    def __init__(self, shares: SourceShares):
        self.shares = shares
        self.path: list[tuple[str, int]] = []
        self.terms: list[int] = []  # that pass through each node of the path
        self.source = np.zeros(len(shares.names), np.int64)
        self.share = np.zeros(len(shares.names), np.int64)
        self.sums: dict[int, np.ndarray] = {}

    def insert(self, row: list[tuple[str, int]], terms: int) -> None:
        """Add a row of (source, count) that so many terms have."""
        common = 0
        while common < min(len(row), len(self.path)) and row[common] == self.path[common]:
            common += 1
        self.leave(common)
        for depth, (name, count) in enumerate(row[common:], common):
            source = self.shares.number[name]
            self.source[depth], self.share[depth] = source, self.shares.share(source, count)
        self.path += row[common:]
        self.terms += [0] * (len(row) - common)
        self.terms[-1] += terms

    def leave(self, depth: int) -> None:
        """Close the nodes below a depth: no later row passes through them."""
        end, absent = len(self.path), self.shares.absent
        if end <= depth:
            return
        for at in range(end - 1, max(depth, 1) - 1, -1):
            self.terms[at - 1] += self.terms[at]
        own, share = self.source[depth:end, None], self.share[depth:end, None]
        above, other = self.source[:end], self.share[:end]
        without, missing = np.abs(share - absent), np.abs(absent[own] - absent)
        sums = without - missing
        both = np.abs(share - other) - np.abs(absent[own] - other) - sums[:, above]
        sums[:, above] += np.tril(both, depth - 1)  # each node with those above it
        sums *= np.array(self.terms[depth:])[:, None]
        for source, values in zip(own[:, 0].tolist(), sums, strict=True):
            if source in self.sums:
                self.sums[source] += values
            else:
                self.sums[source] = values.copy()
        del self.path[depth:], self.terms[depth:]


def _correct(shared: Broadcast, smoothing: int):
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, tree = None, None

        def table() -> pa.RecordBatch:
            names, sums = tree.shares.names, tree.sums
            tree.sums = {}
            return pa.record_batch({
                "lang": pa.repeat(lang, len(sums) * len(names)), "a": pa.array([names[i] for i in sums for _ in names], pa.string()),
                "b": pa.array(names * len(sums), pa.string()), "value": np.concatenate(list(sums.values()))})

        for batch in batches:
            for row in batch.to_pylist():
                if tree is None or row["lang"] != lang:
                    if tree:
                        tree.leave(0)
                        yield table()
                    lang = row["lang"]
                    tree = PatternTree(SourceShares(*shared.value[lang], smoothing))
                tree.insert([(u["source"], u["n"]) for u in row["uses"]], row["terms"])
                if len(tree.sums) > 1 and len(tree.sums) * len(tree.shares.names) > HELD_SUMS:
                    yield table()
        if tree:
            tree.leave(0)
            yield table()
    return correct


def source_divergence(texts: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_texts: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part `pair` lists all other sources of the language by how much they differ,
    part `term` the `top` terms that the source uses more than its language does.
    Values are billionths.  Only terms in `min_texts` texts of the language count.
    Nulls count as empty, also as the name of a language or source; repeated rows
    count each.  A source without terms is compared too.

    Each task is sent one row per source; the result has one per pair of them.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    rows = texts.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    # Tasks have summed their terms up, so a frequent one has a row for each task.
    counts = rows.mapInArrow(count_terms, "lang string, term string, texts long, sources array<string>, counts array<long>")
    common = (counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.collect_list(F.arrays_zip("sources", "counts")).alias("uses"))
              .where(F.col("texts") >= min_texts).select("lang", "term", F.inline(F.flatten("uses"))))
    terms = (common.groupBy("lang", "term", F.col("sources").alias("source")).agg(F.sum("counts").alias("n")).groupBy("lang", "term")
             .agg(F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses")).checkpoint())
    used = terms.select("lang", "term", "total", F.inline("uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_total"))
    groups = (rows.select("lang", "source").distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["source_total", "n_terms", "lang_total"]).checkpoint())

    def share(count: str | Column, total: str) -> Column:
        value = (F.lit(count) if isinstance(count, int) else F.col(count)) + smoothing
        return F.lit(1) + F.call_function("div", value.cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                                          (F.col(total) + smoothing * F.col("n_terms")).cast("decimal(19,0)"))

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    above = (used.join(groups, ["lang", "source"]).withColumn("value", share("n", "source_total") - share("total", "lang_total"))
             .where("value > 0").withColumnRenamed("term", "item"))

    sizes: dict[str, tuple[list, int]] = {}
    for r in groups.where("n_terms > 0").orderBy("lang", "source").toLocalIterator():
        sizes.setdefault(r["lang"], ([], r["n_terms"]))[0].append((r["source"], r["source_total"]))
    paths = terms.groupBy("lang", "uses").agg(F.count("*").alias("terms")).repartitionByRange("lang", "uses")
    corrections = (paths.sortWithinPartitions("lang", "uses")
                   .mapInArrow(_correct(spark.sparkContext.broadcast(sizes), smoothing), "lang string, a string, b string, value long")
                   .groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("correction")))
    own = groups.select("lang", "source", "n_terms", F.when(F.col("n_terms") > 0, share(0, "source_total")).alias("absent"))
    other = own.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    pairs = (own.join(other, "lang").where("source <> item")
             .withColumns({"a": F.least("source", "item"), "b": F.greatest("source", "item")})
             .join(corrections, ["lang", "a", "b"], "left")
             .withColumn("value", F.coalesce(F.col("n_terms") * F.abs(F.col("absent") - F.col("other")) + F.coalesce("correction", F.lit(0)), F.lit(0))))
    return ranked(pairs, "pair").unionAll(ranked(above, "term").where(F.col("rank") <= top))
