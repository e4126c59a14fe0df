"""Running reports: after the whole table has arrived the result equals the
batch report, also when the stream is stopped and restarted midway."""

import os

import pyarrow.parquet as pq

from samples import data
from tiffin.operators.cleaning import clean_customers, clean_orders, dedupe_payments
from tiffin.operators.delays import city_delays
from tiffin.plans.inputs import typed_tables
from tiffin.sources.schemas import ORDERS, PAYMENTS
from tiffin.streaming import running


def split_file(src, out_dir, name, parts):
    """Write the rows of one Parquet file as ``parts`` files, keeping file order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for k in range(parts):
        path = os.path.join(out_dir, f"{name}-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def test_city_delays_stream_with_restart(spark, scratch):
    folder = data("odd")
    src = os.path.join(scratch, "stream_src_orders")
    stage = os.path.join(scratch, "stream_stage_orders")
    parts = split_file(f"{folder}/{ORDERS}.parquet", stage, ORDERS, 4)
    os.makedirs(src, exist_ok=True)
    customers = clean_customers(typed_tables(spark, folder).customers)
    ckpt, out = os.path.join(scratch, "ckpt_city"), os.path.join(scratch, "out_city")
    for p in parts[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    stream = running.file_stream(spark, src, ORDERS, files_per_batch=1)
    running.running_city_delays(stream, customers, ckpt, out)
    for p in parts[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    stream = running.file_stream(spark, src, ORDERS, files_per_batch=1)
    got = running.running_city_delays(stream, customers, ckpt, out)
    expected = city_delays(clean_orders(typed_tables(spark, folder).orders), customers)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_payment_stream_keeps_lowest_id_whatever_the_arrival(spark, scratch):
    folder = data("odd")
    stage = os.path.join(scratch, "stream_stage_payments")
    src = os.path.join(scratch, "stream_src_payments")
    parts = split_file(f"{folder}/{PAYMENTS}.parquet", stage, PAYMENTS, 3)
    os.makedirs(src, exist_ok=True)
    for p in reversed(parts):
        os.link(p, os.path.join(src, os.path.basename(p)))
    ckpt = os.path.join(scratch, "ckpt_pay")
    stream = running.file_stream(spark, src, PAYMENTS, files_per_batch=1)
    got = running.running_payment_dedupe(stream, ckpt, os.path.join(scratch, "pay_log"), os.path.join(scratch, "pay_out"))
    expected = dedupe_payments(typed_tables(spark, folder).payments, keep_first=True)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_streams_read_tables_of_part_files(spark, scratch):
    """A table stored as a folder of parts gives the same running result as one stored as a file."""
    import os
    import shutil

    from tiffin.plans import streams

    one, parts = data("sf0.001"), os.path.join(scratch, "parts")
    os.makedirs(parts)
    shutil.copy(f"{one}/customers.parquet", parts)
    for table in ("delivery_orders", "payments"):
        spark.read.parquet(f"{one}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    for job in (streams.stream_city_delays, streams.stream_cancellations_by_hour, streams.stream_monthly_revenue):
        rows = [sorted(map(str, job(spark, folder).collect())) for folder in (one, parts)]
        assert rows[0] and rows[0] == rows[1]
    assert streams.stream_dedupe_payments(spark, one).count() == streams.stream_dedupe_payments(spark, parts).count()
