"""Exact clustering of vectors around centroids, with a progressive search over Walsh-Hadamard coefficients.

Vectors of whole numbers are transformed once. A transform by rows of +1 and -1
keeps distances, up to a factor of the width, and puts coarse differences first.
The search adds up squared differences of ever finer coefficients. What the rest
can add lies between two bounds that follow from the lengths of both remainders,
so a centroid that is strictly worse than another is given up early. Those left
are compared in all coefficients, hence every assignment is exact.

Each round reads the transformed vectors once and returns sums per cluster:
a table of clusters times width, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.search import quantised
from tiffin.llm.storage import stored

WIDTH = 64
CLUSTERS = 8
ROUNDS = 10
#: Components stay below this size, so that every sum of squares fits 64 bits.
LIMIT = 1 << 24
#: Vectors compared at a time.
BLOCK = 4096
_BLOCKS = "ids binary, parts binary"
_SUMS = "cluster int, place int, total long, n long"
_ASSIGNED = "vec_id long, cluster int, distance long"


def signs(width: int = WIDTH) -> np.ndarray:
    """The transform: rows of +1 and -1 with ever more changes of sign. ``width`` is a power of two."""
    out = np.ones((1, 1), np.int64)
    while len(out) < width:
        out = np.block([[out, out], [out, -out]])
    return out[np.argsort((np.diff(out) != 0).sum(1), kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and the squared distance, all transformed."""
    width = vectors.shape[1]
    partial = np.zeros((len(vectors), len(centroids)), np.int64)
    left = np.ones(partial.shape, bool)
    own, other = (np.einsum("ij,ij->i", x, x) for x in (vectors, centroids))
    done, until = 0, max(1, width // 16)
    while done < width:
        a, b = vectors[:, done:until], centroids[:, done:until]
        for j in range(len(centroids)):
            rows = np.flatnonzero(left[:, j])
            apart = a[rows] - b[j]
            partial[rows, j] += np.einsum("ij,ij->i", apart, apart)
        own = own - np.einsum("ij,ij->i", a, a)
        other = other - np.einsum("ij,ij->i", b, b)
        x, y = np.sqrt(own.astype(float))[:, None], np.sqrt(other.astype(float))[None, :]
        most = np.where(left, partial + (x + y) ** 2, np.inf).min(1, keepdims=True)
        # The margin is far above what rounding can add.
        left &= partial + (x - y) ** 2 <= most * (1 + 1e-9)
        done, until = until, min(2 * until, width)
    partial[~left] = np.iinfo(np.int64).max
    best = partial.argmin(1)
    return best, partial[np.arange(len(partial)), best]


def _transformed(vectors: DataFrame, width: int) -> DataFrame:
    matrix = signs(width).T

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                values = part.column("values").flatten().to_numpy().reshape(-1, width)
                ids = part.column("vec_id").cast(pa.int64()).to_numpy()
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "parts": [(values @ matrix).astype(np.int32).tobytes()]})

    return vectors.select("vec_id", "values").mapInArrow(pack, _BLOCKS)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, parts in zip(batch.column("ids"), batch.column("parts"), strict=True):
            values = np.frombuffer(parts.as_buffer(), np.int32).reshape(-1, width)
            yield np.frombuffer(ids.as_buffer(), np.int64), values.astype(np.int64)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean, or where it was without any."""
    k, width = centroids.shape
    matrix = signs(width)
    known = centroids @ matrix.T

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, values in _blocks(batches, width):
            cluster, _ = nearest(values, known)
            for j in range(k):
                totals[j] += values[cluster == j].sum(0)
            counts += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": np.repeat(held, width).astype(np.int32),
                "place": np.tile(np.arange(width, dtype=np.int32), len(held)),
                "total": totals[held].reshape(-1),
                "n": np.repeat(counts[held], width),
            }
        )

    sums = blocks.mapInArrow(add_up, _SUMS).groupBy("cluster", "place")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    found = np.zeros((k, width), object)
    members = [0] * k
    for row in sums.agg(total, F.sum("n").alias("n")).collect():
        found[row.cluster, row.place], members[row.cluster] = int(row.total), row.n
    moved = centroids.copy()
    for j in np.flatnonzero(members):
        moved[j] = found[j] @ matrix.astype(object) // width // members[j]
    return moved


def clusters(vectors: DataFrame, first: Column, k: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH) -> DataFrame:
    """Assign each (vec_id, values) row to one of ``k`` centroids, after ``rounds`` rounds of moving them.

    ``values`` are whole numbers. Centroids start as the ``k`` vectors that come first
    by ``first``. A vector goes to its nearest centroid, ties to the smaller number; a
    centroid moves to the floor of its vectors' mean, and stays without any.

    Rows take no part if ``values`` is null, has another length than ``width`` or a
    component that is null or as large as ``LIMIT``. Rows that repeat a ``vec_id`` or
    a vector each count. With fewer than ``k`` vectors there are fewer centroids, and
    without any no rows. Other columns are ignored.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (its
    sums over the cluster and over all rows) and centroid, an array.
    """
    spark = vectors.sparkSession
    sound = F.forall("values", lambda x: x.isNotNull() & (F.abs(x) < LIMIT))
    vectors = vectors.where((F.size("values") == width) & sound)
    start = vectors.orderBy(first, "values").select("values").limit(k).collect()
    centroids = np.array([row.values for row in start], np.int64).reshape(-1, width)
    blocks = stored(_transformed(vectors, width), "transformed-vectors")
    for _ in range(rounds if len(centroids) else 0):
        moved = _moved(blocks, centroids)
        if (moved == centroids).all():
            break  # further rounds change nothing
        centroids = moved
    known = centroids @ signs(width).T

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _blocks(batches, width):
            cluster, distance = nearest(values, known)
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": cluster.astype(np.int32), "distance": distance // width})

    assigned = stored(blocks.mapInArrow(assign, _ASSIGNED), "assigned-vectors")
    places = spark.createDataFrame([(j, x.tolist()) for j, x in enumerate(centroids)], "cluster int, centroid array<long>")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    about = places.join(sums, "cluster").join(F.broadcast(total), how="cross")  # one row
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in eight clusters, with a checksum of each centroid.

    The start is the same in every run: the vectors whose ids come first by a hash.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    values = rows.select("vec_id", quantised(F.col("embedding")).alias("values"))
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clusters(values, order).withColumn("centroid_sha256", F.sha2(text, 256)).drop("centroid")
