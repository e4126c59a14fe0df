"""Splitting documents by a table of ids, so that a join moves few texts, and telling rows of equal id apart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.storage import stored

#: Bits by which ids are marked: 8 MB, whatever the number of ids.
BITS = 1 << 26
#: Bits that Spark puts in one value of ``bitmap_construct_agg``.
_BLOCK = 32768


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents whose ``doc_id`` may be in ``ids``, and the others, whose id surely isn't.

    The first part holds every document of ``ids`` and a few more, as an id is
    looked up by one bit of its hash. It still has to be joined with ``ids``; the
    second part stays where it is. With far more ids than bits, most documents land
    in the first part. ``ids`` is read once for this, so it should be a stored table.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITS))
    block, bit = F.floor(slot / _BLOCK).alias("block"), (slot % _BLOCK).alias("bit")
    marks = ids.select(block, bit).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    # Whole rows are kept as one column, so that no column of theirs can clash.
    looked_up = documents.select(F.struct("*").alias("document"), block, bit).join(F.broadcast(marks), "block", "left")
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 AS int) + 1, 1)")), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    return looked_up.where(marked).select("document.*"), looked_up.where(~marked).select("document.*")


def with_unique_ids(documents: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of an operator that needs a unique ``doc_id``, for documents that may repeat one.

    One row of each id keeps it. While the operator runs, the others have ids of
    their own above all given ones, so they count as later than any other document.
    """
    repeated = stored(documents.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return operator(documents)
    largest = documents.agg(F.max("doc_id")).first()[0]
    among, others = split_by_ids(documents, repeated)
    among = among.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    among = stored(among, "rows-of-repeated-ids")
    order = F.struct(F.xxhash64("document.text").alias("text"), "row")
    first = among.groupBy("document.doc_id").agg(F.min(order).alias("first")).select("first.row")
    further = among.select("row", F.col("document.doc_id").alias("given")).join(first, "row", "left_anti")
    further = stored(further.withColumn("new", F.col("row") + F.lit(largest).cast("long") + 1), "further-rows")
    renamed = among.join(further.select("row", "new"), "row", "left")
    renamed = renamed.select(F.col("document").withField("doc_id", F.coalesce("new", "document.doc_id")).alias("document"))
    result = operator(others.unionAll(renamed.select("document.*")))
    back = result.select(F.struct("*").alias("result"), F.col("doc_id").alias("new")).join(further.select("new", "given"), "new", "left")
    return back.select(F.col("result").withField("doc_id", F.coalesce("given", "result.doc_id")).alias("result")).select("result.*")
