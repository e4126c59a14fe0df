"""WARC archives in which repeated payloads are stored once.

Payload digests are shuffled without the payloads. The first page of each digest
becomes a response record and is archived where it was read; pages with the same
payload become revisit records that refer to it. Each record is a gzip member of its own, so archives can be
read from any record on.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.lookup import split_by_ids
from tiffin.llm.storage import open_input, open_output, shared_folder, stored

#: Smaller payloads are stored again, since a revisit record would save nothing.
LEAST_BYTES = 100
ARCHIVES = "archive string, records long"
RECORDS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, intact boolean"
)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(page_id, url, html) with ``digest`` and, for later copies of a payload, the first copy's ``refers_to`` and ``refers_url``.

    A null html is an empty payload. Only digests and ids meet on a digest, and
    each task passes on one row per digest to find the first. Of rows that repeat a
    ``page_id``, those with the first copy of a payload all keep it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    heads = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "url", F.sha2(payload, 256).alias("digest"))
    first = heads.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies"))
    first = first.where("copies > 1").select("digest", "first")
    later = (
        heads.select(F.col("page_id").alias("doc_id"), "digest")
        .distinct()
        .join(first, "digest")
        .where("doc_id > first.page_id")
        .select("doc_id", "digest", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_url"))
    )
    later = stored(later, "revisits")
    rows = pages.select(F.col("page_id").alias("doc_id"), "url", "html", F.sha2(payload, 256).alias("digest"))
    among, others = split_by_ids(rows, later)
    nothing = F.lit(None)
    others = others.select("*", nothing.cast("long").alias("refers_to"), nothing.cast("string").alias("refers_url"))
    found = among.join(later, ["doc_id", "digest"], "left").select(others.columns).unionAll(others)
    # A revisit's payload isn't written, only its digest and size.
    again = F.col("refers_to").isNotNull()
    return found.select(
        F.col("doc_id").alias("page_id"),
        "url",
        F.when(~again, payload).alias("payload"),
        "digest",
        F.octet_length(payload).cast("long").alias("size"),
        "refers_to",
        "refers_url",
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES, date: datetime | None = None) -> DataFrame:
    """Write (page_id, url, html) rows as WARC archives; returns each archive's name and number of records.

    An archive whose task failed is not listed. Null addresses leave the target
    header out. An empty table gives no archive; other columns are ignored.
    """
    written = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, count = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for start in range(0, len(batch), 64):
                for row in batch.slice(start, 64).to_pylist():
                    file = file or open_output(folder, name)
                    file.write(gzip.compress(_record(row, written), 4, mtime=0))
                    count += 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return with_revisits(pages, least_bytes).mapInArrow(write, ARCHIVES)


def _address(url: str) -> str:
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]")


def _record(row: dict, date: str) -> bytes:
    again = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = http if again else http + row["payload"]
    head = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<{_ID}{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _address(row["url"]) if row["url"] else None,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": _SAME_PAYLOAD if again else None,
        "WARC-Refers-To": f"<{_ID}{row['refers_to']}>" if again else None,
        "WARC-Refers-To-Target-URI": _address(row["refers_url"]) if again and row["refers_url"] else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(file) -> dict[str, str]:
    """Header lines up to the empty line, by lower-case name."""
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records(file) -> Iterator[dict]:
    """The records of an open archive, one at a time; ``intact`` tells whether a payload has its digest."""
    with gzip.open(file) as archive:
        while archive.readline():
            head = _headers(archive)
            left = int(head["content-length"])
            began = archive.tell()
            archive.readline()
            http = _headers(archive)
            payload = archive.read(left - (archive.tell() - began))
            archive.read(4)
            again = head["warc-type"] == "revisit"
            digest = head["warc-payload-digest"].removeprefix("sha256:")
            refers = head.get("warc-refers-to", "").strip("<>").removeprefix(_ID)
            yield {
                "page_id": int(head["warc-record-id"].strip("<>").removeprefix(_ID)),
                "payload_bytes": int(http["content-length"]) if again else len(payload),
                "payload_digest": digest if again else hashlib.sha256(payload).hexdigest(),
                "record_type": head["warc-type"],
                "refers_to": int(refers) if refers else None,
                "url": head.get("warc-target-uri"),
                "intact": again or hashlib.sha256(payload).hexdigest() == digest,
            }


def read_archives(spark: SparkSession, folder: str, archives: list[str]) -> DataFrame:
    """One row per record of the named archives, without payloads."""
    schema = spark.createDataFrame([], RECORDS).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for name in (x for batch in batches for x in batch.column("archive").to_pylist()):
            with open_input(folder, name) as file:
                yield pa.RecordBatch.from_pylist(list(records(file)), arrow)

    listed = spark.createDataFrame([(i, x) for i, x in enumerate(archives)], "number int, archive string")
    return listed.repartitionById(max(1, len(archives)), F.col("number")).mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table and report each record as read back."""
    files = shared_folder(spark, "warc")
    written = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), files).collect()
    return read_archives(spark, files, [x.archive for x in written])
