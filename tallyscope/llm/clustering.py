"""Groups vectors around centroids with whole-number arithmetic only.

Components become integers, so that sums and distances are exact and the result
doesn't depend on how the rows are dealt out.  In each round a task tabulates,
for each dimension, the squared difference of every integer that occurs there to
every centroid; a vector's distances are then sums of looked-up values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.session import ensure_checkpoint_dir

#: Integers beyond this count as this, so that squared distances stay whole 64-bit numbers.
LARGEST = 2 ** 26
LONGEST_SUM = 2 ** 63 - 1


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row of `vectors` to each row of `centroids`, all integers."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T, strict=True):
        occurring, at = np.unique(values, return_inverse=True)
        total += ((occurring[:, None] - centres) ** 2)[at]
    return total


def _read(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _sum_up(centroids: np.ndarray):
    """Per cluster the sums of its vectors' components, and after them their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        sums = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            vectors = _read(batch, size)
            cluster = squared_distances(vectors, centroids).argmin(axis=1)
            np.add.at(sums, cluster, np.c_[vectors, np.ones(len(vectors), np.int64)])
        yield pa.record_batch({"cluster": pa.array(range(k), pa.int32()), "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})
    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_read(batch, centroids.shape[1]), centroids)
            yield pa.record_batch({"key": batch.column(0), "cluster": distances.argmin(axis=1).astype(np.int32),
                                   "distance": distances.min(axis=1)})
    return assign


def whole_vectors(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """(key, values) of the vectors with `size` finite components, each as floor(scale * component)."""
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    value = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(key).alias("key"), value.alias("values"))


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64,
                    clusters: int = 16, rounds: int = 3, seed: str = "1") -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Vectors that are null, have another size or a component that is null or not
    finite are left out.  The centroids start as the vectors whose keys hash
    lowest together with `seed`; each round moves them to the whole-number mean of
    their vectors, and one without vectors stays.  A vector as near to two
    centroids goes to the first.  Repeated rows count each; rows without a key are
    the last to become centroids.  With fewer vectors than `clusters` there are
    as many clusters as vectors, and none in an empty table.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = whole_vectors(vectors, key, vector, size, scale).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "values").limit(clusters).collect()
    centroids = np.array([r["values"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        sums = whole.mapInArrow(_sum_up(centroids), "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
        totals = np.zeros((len(first), size + 1), object)
        for r in sums.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("n")).collect():
            totals[r["cluster"], r["pos"]] = int(r["n"])
        for centroid, total in zip(centroids, totals, strict=True):
            if total[-1]:
                centroid[:] = [t // total[-1] for t in total[:-1]]
    kind = whole.schema["key"].dataType.simpleString()
    placed = whole.mapInArrow(_assign(centroids), f"key {kind}, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: int(r["n"]) for r in
               placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    about = [(c, min(n, LONGEST_SUM), min(sum(inertia.values()), LONGEST_SUM),
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, n in inertia.items()]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(F.broadcast(facts), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
