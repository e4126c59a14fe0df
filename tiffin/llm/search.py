"""Exact search for the best inner products with a three-phase uniform threshold.

Vectors are cut into slices of components, and every slice is scored by itself.
First, the best partial scores of each slice give a few candidates per query,
whose true scores set a safe cutoff: a vector that beats it must reach an equal
share of it in some slice. Second, the slices report every vector that reaches
the share. Third, the other slices' scores are added for the reported vectors
only, where the vector lies, and the best of each block are compared.

Equal vectors are searched once, with as many of their ids as a result can need.
Queries meet vectors in blocks, never row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.storage import stored

SLICES = 2
BLOCK = 2048
_BLOCKS = "ids binary, parts binary"
_SCORES = "query long, vector long, score long"


def quantised(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null, NaN or infinite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, whole)


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point where it is exact, since that is faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _packed(vectors: DataFrame, width: int, columns: list[str]) -> DataFrame:
    """Rows (id, values, ...) as blocks of binary matrices, stored; ``columns`` are put before the values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                extra = [part.column(c).to_numpy(zero_copy_only=False)[:, None] for c in columns]
                held = np.hstack([*extra, _matrix(part.column("values").to_pylist(), width)]).astype(np.int64)
                ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "parts": [held.tobytes()]})

    return stored(vectors.select("id", *columns, "values").mapInArrow(pack, _BLOCKS), "vector-blocks")


def _best_scores(asked: DataFrame, held: DataFrame, best: int, cuts: np.ndarray, shared: bool) -> DataFrame:
    """Exact scores of the ``best`` vectors per query and block, among those that stand out in some slice.

    These are the ``best`` of each slice or, if the queries have a ``shared`` cutoff
    as their first value, all that reach it. Equal scores at the end all stay.
    """
    asked = asked.select(F.col("ids").alias("q_ids"), F.col("parts").alias("q_parts"))
    # Every block of vectors meets every block of queries: the search itself, thousands of scores per row.
    met = held.join(asked, how="cross")
    none = np.iinfo(np.int64).min

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for i in range(len(batch)) for x in batch.slice(i, 1).to_pylist()):
            q_ids, ids = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "ids"))
            q = np.frombuffer(row["q_parts"], np.int64).reshape(len(q_ids), -1)
            v = np.frombuffer(row["parts"], np.int64).reshape(len(ids), -1)
            share, q = (q[:, :1], q[:, 1:]) if shared else (None, q)
            scores = np.zeros((len(q_ids), len(ids)), np.int64)
            stands_out = np.zeros(scores.shape, bool)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                partial = _products(q[:, a:b], v[:, a:b])
                stands_out |= partial >= (share if shared else _least(partial, best))
                scores += partial
            scores[~stands_out] = none
            i, j = np.nonzero(stands_out & (scores >= _least(scores, best)))
            yield pa.RecordBatch.from_pydict({"query": q_ids[i], "vector": ids[j], "score": scores[i, j]})

    return met.mapInArrow(score, _SCORES)


def _least(scores: np.ndarray, best: int) -> np.ndarray:
    """The last of each row's ``best`` scores."""
    at = max(scores.shape[1] - best, 0)
    return np.partition(scores, at, axis=1)[:, at : at + 1]


def _ranked(rows: DataFrame, by: list[str], order: list[Column], most: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def best_products(rows: DataFrame, is_query: Column, k: int = 10, slices: int = SLICES) -> DataFrame:
    """For each query among (vec_id, values) rows, the k other rows of the highest inner product.

    Ties go to the smaller ``vec_id``. Rows with null ``values`` take no part;
    components that a shorter vector lacks count as 0. ``vec_id`` is unique.
    Returns query_id, rank (from 1), vec_id and score.
    """
    rows = rows.where(F.col("values").isNotNull()).select("vec_id", "values", is_query.alias("asks"))
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    most = k + 1  # one may be the query itself
    alike = _ranked(rows, ["values"], [F.col("vec_id")], most)
    vectors = alike.groupBy("values").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids"))
    vectors = stored(vectors, "different-vectors")
    asking = rows.where("asks")
    queries = stored(asking.groupBy("values").agg(F.min("vec_id").alias("id")), "queries")
    cuts = np.linspace(0, width, min(slices, max(width, 1)) + 1).astype(int)
    # Full blocks: each of the queries' meets each of the vectors'.
    parts = max(1, queries.count() // BLOCK)
    held = _packed(vectors.coalesce(max(1, vectors.count() // BLOCK)), width, [])

    known = _ranked(_best_scores(_packed(queries.coalesce(parts), width, []), held, most, cuts, False), ["query"], [F.desc("score")], most)
    # With fewer vectors than that, every one is needed.
    cutoff = known.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    share = F.when(F.col("n") == most, F.ceil(F.col("least") / (len(cuts) - 1))).otherwise(F.lit(-(2**62)))
    cut = queries.join(cutoff, F.col("id") == F.col("query")).select("id", "values", share.alias("share"))
    found = _best_scores(_packed(cut.coalesce(parts), width, ["share"]), held, most, cuts, True)
    scored = _ranked(found, ["query"], [F.desc("score"), F.col("vector")], most)

    whole = scored.join(vectors.select(F.col("id").alias("vector"), "ids"), "vector")
    whole = _ranked(whole.select("query", "score", F.explode("ids").alias("vec_id")), ["query"], [F.desc("score"), F.col("vec_id")], most)
    names = asking.join(queries, "values").select(F.col("id").alias("query"), F.col("vec_id").alias("query_id"))
    own = whole.drop("rank").join(names, "query").where("vec_id <> query_id")
    return _ranked(own, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all embeddings."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("values"))
    return best_products(rows, F.col("vec_id") % 100 == 0)
