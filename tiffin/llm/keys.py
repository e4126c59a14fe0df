"""Sorted 64-bit keys packed for a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose keys one bucket holds on average, at most.
BUCKET_BYTES = 1 << 27


def bucket_count(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for the keys of all texts: one per shuffle partition, or more if these would be too large for a task."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))


def planes(x: np.ndarray) -> bytes:
    """Bytes of integers, place by place: sorted keys and small counts then compress well."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes()


def unplanes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def bucket_starts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where in sorted keys each of equal ranges of the key space begins."""
    edges = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]])
