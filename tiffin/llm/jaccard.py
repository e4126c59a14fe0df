"""Exact n-gram Jaccard join of documents, with a way for small sets and one for large ones.

Documents with equal sets of shingles are joined once, by their first. For the
others, each chunk of documents learns how many documents hold each of its
shingles. A shingle that no other document holds can't be in an intersection.

A small set lists the subsets that an intersection with a similar set could be.
Two sets with such a subset in common are similar if the smallest set that lists
it is similar to either, so each is compared with that one alone. The subsets of
a large set are too many. It is entered in the inverted lists of its rarest
shingles, of which similar sets must share one. A list's most typical document is
compared with all others, and only what that leaves apart is compared further.
The boundary between small and large lies where listing subsets costs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.keys import bucket_count, bucket_starts, planes, unplanes
from tiffin.llm.lookup import split_by_ids, with_unique_ids
from tiffin.llm.storage import stored
from tiffin.llm.words import Words, grams, mix, word_blocks

SHINGLE = 4
PERCENT = 85
#: Subsets that cost as much as one entry in an inverted list, which brings a comparison of whole sets.
ENTRY_COST = 16
_SETS = "doc_id long, n_shingles long, digest long, check long"
_ASKED = "bucket int, chunk int, keys binary, counts binary"
_ANSWERS = "chunk int, bucket int, counts binary"
_SIGNATURES = "doc_id long, n long, own long, small boolean, keys array<long>, places array<int>, parity array<long>, shared binary"
_LINKS = "a long, b long"


def missing(n: int, percent: int = PERCENT) -> int:
    """How many elements of a set of ``n`` may lie outside its intersection with a similar set."""
    return n - -(-percent * n // 100)


def boundary(percent: int = PERCENT) -> int:
    """The largest set whose subsets cost no more than its entries in inverted lists."""
    n = 1
    while sum(comb(n + 1, i) for i in range(missing(n + 1, percent) + 1)) <= ENTRY_COST * (missing(n + 1, percent) + 1):
        n += 1
    return n


def _sets(found: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, in order of their hashes."""
    hashes, first = grams(found, size)
    return [np.unique(x) for x in np.split(hashes, first[1:-1])] if len(first) > 1 else []


def shingle_sets(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Per document: the number of its distinct shingles, and two checksums of the set."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in word_blocks(batches):
            sets = _sets(found, size)
            sums = [np.array([f(x).sum() for x in sets], np.uint64).view(np.int64) for f in (mix, lambda x: mix(~x))]
            counts = pa.array(list(map(len, sets)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), counts, *map(pa.array, sums)],
                names=["doc_id", "n_shingles", "digest", "check"],
            )

    return documents.select("doc_id", "text").mapInArrow(digest, _SETS)


def _chunk_sets(rows: pa.Table, others: pa.Table, size: int) -> tuple[list[int], list[np.ndarray]]:
    """Sets of a chunk's documents by ascending id, without the ``others``, which repeat an earlier set."""
    left_out, ids, sets = set(others.column("doc_id").to_pylist()), [], []
    for part, found in word_blocks(rows.sort_by("doc_id").to_batches()):
        for doc_id, shingles in zip(part.column("doc_id").to_pylist(), _sets(found, size), strict=True):
            if len(shingles) and doc_id not in left_out:
                ids.append(doc_id)
                sets.append(shingles)
    return ids, sets


def _short(keys: np.ndarray) -> np.ndarray:
    """48 bits of each hash: enough to count by, since counts only decide an order."""
    return keys & np.uint64(0xFFFFFFFFFFFF0000)


def signatures(documents: DataFrame, copies: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Subsets of small sets and rare shingles of large ones, for all documents that could have a similar one."""
    buckets = bucket_count(documents)
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(4 * buckets)).cast("int").alias("chunk")
    dealt, most_small = documents.select(chunk, "doc_id", "text"), boundary(percent)
    nothing = F.lit(None)
    out = copies.select(chunk, "doc_id", nothing.cast("int").alias("bucket"), nothing.cast("binary").alias("counts"))

    def ask(rows: pa.Table, others: pa.Table) -> pa.Table:
        _, sets = _chunk_sets(rows, others, size)
        found = []
        if sets:
            keys, counts = np.unique(_short(np.concatenate(sets)), return_counts=True)
            starts, number = bucket_starts(keys, buckets), rows.column("chunk")[0].as_py()
            for bucket in np.flatnonzero(np.diff(starts)):
                part = slice(starts[bucket], starts[bucket + 1])
                found.append((int(bucket), number, planes(keys[part]), planes(counts[part].astype(np.uint32))))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["bucket", "chunk", "keys", "counts"])

    def answer(rows: pa.Table) -> pa.Table:
        keys = [unplanes(x, np.uint64) for x in rows.column("keys").to_pylist()]
        counts = np.concatenate([unplanes(x, np.uint32) for x in rows.column("counts").to_pylist()])
        known, ids = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.minimum(np.bincount(ids, counts, len(known)), 2**32 - 1).astype(np.uint32)
        parts = np.split(totals[ids], np.cumsum([len(x) for x in keys])[:-1])
        return pa.table([rows["chunk"], rows["bucket"], pa.array(list(map(planes, parts)), pa.binary())], ["chunk", "bucket", "counts"])

    def sign(rows: pa.Table, answers: pa.Table) -> pa.Table:
        has_counts = pa.compute.is_valid(answers["bucket"])
        ids, sets = _chunk_sets(rows, answers.filter(pa.compute.invert(has_counts)), size)
        found = []
        if sets:
            answers = answers.filter(has_counts).sort_by("bucket")
            counts = np.concatenate([unplanes(x, np.uint32) for x in answers["counts"].to_pylist()])
            keys = np.unique(_short(np.concatenate(sets)))
            for doc_id, shingles in zip(ids, sets, strict=True):
                held_by = counts[np.searchsorted(keys, _short(shingles))]
                found += _signature(doc_id, shingles, held_by, most_small, percent)
        columns = list(zip(*found, strict=True)) or [[]] * 8
        types = [*[pa.int64()] * 3, pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
        names = ["doc_id", "n", "own", "small", "keys", "places", "parity", "shared"]
        return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    asked = dealt.groupBy("chunk").cogroup(out.groupBy("chunk")).applyInArrow(ask, _ASKED)
    answers = asked.groupBy("bucket").applyInArrow(answer, _ANSWERS)
    told = answers.select("chunk", F.lit(None).cast("long").alias("doc_id"), "bucket", "counts").unionAll(out)
    return dealt.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(sign, _SIGNATURES)


def _signature(doc_id: int, shingles: np.ndarray, held_by: np.ndarray, most_small: int, percent: int) -> Iterator[tuple]:
    n, spare = len(shingles), missing(len(shingles), percent)
    shared = shingles[held_by > 1]
    own = n - len(shared)
    if own > spare:
        return
    if n <= most_small:
        keys, sizes = [], []
        for left_out in range(spare - own + 1):
            for dropped in combinations(range(len(shared)), left_out):
                keys.append(int(mix(np.delete(shared, dropped)).sum().view(np.int64)))
                sizes.append(len(shared) - left_out)
        yield doc_id, n, own, True, keys, sizes, None, None
    if 100 * n >= percent * most_small:
        order = np.argsort(held_by, kind="stable")[own : spare + 1]
        rare, places = shingles[order].view(np.int64).tolist(), list(range(own, spare + 1))
        yield doc_id, n, own, False, rare, places, _parity(shared), shared.tobytes()


def _parity(shingles: np.ndarray) -> list[int]:
    """For each of 512 parts of the hash space, whether it holds an odd number of shingles, as bits.

    Two sets differ by at least as many shingles as bits.
    """
    counts = np.bincount((mix(shingles) >> np.uint64(55)).astype(np.int64), minlength=512)
    return np.packbits(counts & 1).view(np.int64).tolist()


def _similar(overlap: str, a: str, b: str, percent: int) -> str:
    return f"100 * ({overlap}) >= {percent} * ({a} + {b} - ({overlap}))"


def _links_of_small(signed: DataFrame, percent: int) -> DataFrame:
    entries = signed.where("small").select("doc_id", "n", F.explode(F.arrays_zip("keys", "places")).alias("e"))
    entries = entries.select("doc_id", "n", F.col("e.keys").alias("key"), F.col("e.places").alias("size"))
    smallest = entries.groupBy("key", "size").agg(F.min(F.struct("n", "doc_id")).alias("hub"))
    linked = entries.join(smallest, ["key", "size"]).where("doc_id <> hub.doc_id").where(_similar("size", "n", "hub.n", percent))
    return linked.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct()


#: The most shingles that two sets can share, given where in each the common one stands in order of rarity, and
#: how many each has to itself.
_MOST_SHARED = (
    "least(least(place, other.place) + least(n - place, other.n - other.place), n - own, other.n - other.own)"
)
#: The fewest shingles in which they differ.
_LEAST_APART = (
    "own + other.own + aggregate(zip_with(parity, other.parity, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"
)


def _compared(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of large sets that are similar, by comparing whole sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.to_pydict()
            sets = ([np.frombuffer(x, np.uint64) for x in held[k]] for k in ("set_a", "set_b"))
            overlap = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets, strict=True)], np.int64)
            union = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy() - overlap
            yield batch.select(["a", "b"]).filter(pa.array(100 * overlap >= percent * union))

    sets = signed.where("NOT small")
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"set_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "set_a", "set_b").mapInArrow(compare, _LINKS)


def _links_of_large(signed: DataFrame, percent: int) -> DataFrame:
    entries = signed.where("NOT small").select("doc_id", "n", "own", "parity", F.explode(F.arrays_zip("keys", "places")).alias("e"))
    entries = entries.select("doc_id", "n", "own", "parity", F.col("e.keys").alias("key"), F.col("e.places").alias("place"))
    could = _similar(_MOST_SHARED, "n", "other.n", percent)
    could += f" AND {100 + percent} * ({_LEAST_APART}) <= {100 - percent} * (n + other.n)"
    # The document with the smallest share of shingles of its own is nearest to the others.
    typical = F.struct((F.col("own") / F.col("n")).alias("rank"), "doc_id", "n", "own", "place", "parity")
    hubs = entries.groupBy("key").agg(F.min(typical).alias("other"), F.count("*").alias("entries")).where("entries > 1")
    pairs = entries.join(hubs, "key").where("doc_id <> other.doc_id").where(could)
    pairs = pairs.select(F.col("doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()
    first = stored(_compared(pairs, signed, percent), "links")

    label = first.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label"))
    labelled = entries.join(label, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    labelled = stored(labelled.select("key", "doc_id", "n", "own", "place", "parity", "label"), "entries")
    main = labelled.groupBy("key", "label").count().groupBy("key").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels")
    )
    apart = labelled.join(main.where("labels > 1"), "key").where("label <> main")
    other = labelled.select("key", F.struct("doc_id", "n", "own", "place", "parity", "label").alias("other"))
    pairs = apart.join(other, "key").where("label <> other.label").where(could)
    pairs = pairs.select(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b"))
    return first.unionAll(_compared(pairs.distinct(), signed, percent))


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of all linked documents: the smallest id reachable, by rounds of linking neighbours to their smallest."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component_id"))
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored(smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "edges")


def similar_documents(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: its number of distinct shingles, and the smallest id that it reaches by links.

    Two documents are linked if their intersection holds ``percent`` of their
    union. Words are cut at ASCII white space, with A-Z lower-cased; a text of fewer
    than ``size`` words is one shingle. Texts without words, null ones too, are
    linked with nothing. ``doc_id`` is unique; other columns are ignored.

    The result is groups, not links: documents already connected through a common
    one are not compared, so a document's number of links is not known.
    """
    sets = stored(shingle_sets(documents, size), "sets")
    full = sets.where("n_shingles > 0")
    same = ["n_shingles", "digest", "check"]
    first = full.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(full.join(first, same).where("doc_id > first").select("doc_id", "first"), "copies")
    signed = stored(signatures(documents, copies, size, percent), "signatures")
    links = _links_of_small(signed, percent).unionAll(_links_of_large(signed, percent))
    reached = components(links.unionAll(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    found = sets.select("doc_id", "n_shingles").join(reached, "doc_id", "left")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def one_of_each_group(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns kept, without those that are linked to one of smaller ``doc_id``.

    Further rows of a ``doc_id`` are documents later than all others.
    """

    def apply(rows: DataFrame) -> DataFrame:
        later = similar_documents(rows, size, percent).where("component_id <> doc_id").select("doc_id")
        later = stored(later, "later-copies")
        among, others = split_by_ids(rows, later)
        return others.unionAll(among.join(later, "doc_id", "left_anti").select(rows.columns))

    return with_unique_ids(documents, apply)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the documents table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
