"""Token-id files: fixed-width bit packing with block offsets.

A corpus becomes a folder of shards in ascending document order. A shard packs
each id in the fewest bits that hold the vocabulary. 64 ids of b bits fill b
words of 64 bits, so packing and unpacking are a few numpy operations per lane,
and any block can be read alone.

Layout of a shard (little-endian): the blocks; int64 document ids; int64 ids per
document; int64 byte offset of each block; then five int64: documents, ids,
blocks, bits, and a format mark.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.storage import open_input, open_output, shared_folder
from tiffin.llm.tokens import encoded, tokenizer_json

MARK = 0x53444954
LANES = 64
BLOCK_IDS = 1 << 16
SHARDS = "shard int, name string, documents long, ids long"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids below ``2 ** bits`` into 64-bit words; the last 64 lanes are filled with zeros."""
    lanes = np.zeros((-(-len(ids) // LANES), LANES), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack(words: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed words."""
    words = words.reshape(-1, bits)
    lanes, mask = np.empty((len(words), LANES), np.uint32), np.uint64((1 << bits) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)[:count]


class ShardReader:
    """Random access to one shard's documents and ids."""

    def __init__(self, file):
        self.file = file
        file.seek(-40, io.SEEK_END)
        end = file.tell()
        documents, self.count, blocks, self.bits, mark = np.frombuffer(file.read(40), "<i8").tolist()
        if mark != MARK:
            raise ValueError("not a token-id shard")
        file.seek(end - 8 * (2 * documents + blocks))
        tail = np.frombuffer(file.read(8 * (2 * documents + blocks)), "<i8")
        self.doc_ids, self.lengths, self.offsets = np.split(tail, [documents, 2 * documents])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard, read from the blocks that hold them only."""
        start, stop = max(start, 0), min(stop, self.count)
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        self.file.seek(int(self.offsets[first]))
        held = min(self.count, (last + 1) * BLOCK_IDS) - first * BLOCK_IDS
        words = np.frombuffer(self.file.read(-(-held // LANES) * self.bits * 8), "<u8")
        return unpack(words, self.bits, held)[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write (doc_id, text) rows as token-id shards in ascending document order.

    Returns one row per shard: its number, file name, documents and ids. Null
    and empty texts hold the end id alone; an empty table gives no shard. Other
    columns are ignored. A task that runs again writes a new file, and only the
    files of finished tasks are listed.
    """
    definition = tokenizer_json(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        bits = max(1, (Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length())
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        docs, lengths, offsets, held, count, at, file = [], [], [], np.empty(0, np.uint32), 0, 0, None
        for doc_ids, ids, counts in encoded(batches, definition):
            file = file or open_output(folder, name)
            docs.append(doc_ids)
            lengths.append(counts)
            held, count = np.concatenate([held, ids]), count + len(ids)
            whole = len(held) // BLOCK_IDS * BLOCK_IDS
            if whole:
                file.write(data := pack(held[:whole], bits).astype("<u8").tobytes())
                offsets += range(at, at + len(data), BLOCK_IDS // LANES * bits * 8)
                held, at = held[whole:], at + len(data)
        if file:
            if len(held):
                file.write(pack(held, bits).astype("<u8").tobytes())
                offsets.append(at)
            docs = np.concatenate(docs)
            for part in (docs, *lengths, offsets, [len(docs), count, len(offsets), bits, MARK]):
                file.write(np.asarray(part, "<i8").tobytes())
            file.close()
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "name": [name], "documents": [len(docs)], "ids": [count]}
            )

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, SHARDS)


def read_token_digests(spark: SparkSession, folder: str, shards: list) -> DataFrame:
    """Per document of the listed shards: position of its first id, number and checksum of its ids."""
    start, rows = 0, []
    for shard in sorted(shards, key=lambda x: x.shard):
        rows.append((len(rows), shard.name, start))
        start += shard.ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_input(folder, row["name"]) as file:
                shard = ShardReader(file)
                ends = np.cumsum(shard.lengths)
                starts, sums, first = ends - shard.lengths, [], 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + 16 * BLOCK_IDS, "right")))
                    ids = shard.ids(int(starts[first]), int(ends[last - 1])).astype("<u4", copy=False)
                    cuts = starts[first:last] - starts[first]
                    sums += [zlib.crc32(ids[a : a + n]) for a, n in zip(cuts, shard.lengths[first:last], strict=True)]
                    first = last
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (shard.doc_ids, row["start"] + starts, shard.lengths, sums)],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    listed = spark.createDataFrame(rows, "shard int, name string, start long")
    return listed.repartitionById(max(1, len(rows)), F.col("shard")).mapInArrow(read, DIGESTS)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents table into token-id files and report each document as read back."""
    files = shared_folder(spark, "token-ids")
    shards = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files).collect()
    return read_token_digests(spark, files, shards)
