"""Streams fed in several files and micro-batches, restarted and replayed."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens import reference_sql
from cohortlens.streaming import jobs
from cohortlens.streaming.io import read_stream
from tests.compare import assert_same, data_dir, duck_rows, spark_rows


def _land(table: str, parts: int, reverse: bool = False) -> str:
    """Split a table into ``parts`` files in a fresh landing folder."""
    src = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    n = src.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [src.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"{table}-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"{table}-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _resend(folder: str, table: str, index: int) -> None:
    """Land a copy of an already processed file again (a re-sent batch)."""
    data = pq.read_table(os.path.join(folder, f"{table}-{index:03d}.parquet"))
    pq.write_table(data, os.path.join(folder, f"{table}-resent-{index:03d}.parquet"))


def test_recap_current_survives_restart_and_resent_rows(spark):
    folder = _land("daily_sales", 4)
    out = tempfile.mkdtemp(prefix="recap-current-")
    target, ckpt = f"{out}/target", f"{out}/checkpoint"
    first = jobs.recap_current(spark, read_stream(spark, folder, "daily_sales", max_files_per_trigger=1), target, ckpt)
    expected = duck_rows(reference_sql.render("streaming_recap_current"), data_dir("odd"))
    assert_same(spark_rows(first), expected, "first run")
    # Restart on the same checkpoint after a batch is re-sent.
    _resend(folder, "daily_sales", 1)
    again = jobs.recap_current(spark, read_stream(spark, folder, "daily_sales", max_files_per_trigger=1), target, ckpt)
    assert_same(spark_rows(again), expected, "after restart")


def test_first_payments_any_arrival_order(spark):
    folder = _land("payments", 3, reverse=True)
    out = tempfile.mkdtemp(prefix="first-payments-")
    result = jobs.first_payments(
        spark, read_stream(spark, folder, "payments", max_files_per_trigger=1), f"{out}/t", f"{out}/c"
    )
    expected = duck_rows(reference_sql.render("streaming_first_payments"), data_dir("odd"))
    assert_same(spark_rows(result), expected, "first payments")


def test_daily_revenue_counts_late_copies_once(spark):
    folder = _land("payments", 3)
    out = tempfile.mkdtemp(prefix="daily-revenue-")
    target, ckpt = f"{out}/t", f"{out}/c"
    jobs.daily_revenue(spark, read_stream(spark, folder, "payments", max_files_per_trigger=1), target, ckpt)
    _resend(folder, "payments", 0)
    result = jobs.daily_revenue(spark, read_stream(spark, folder, "payments", max_files_per_trigger=1), target, ckpt)
    expected = duck_rows(reference_sql.render("streaming_daily_revenue"), data_dir("odd"))
    assert_same(spark_rows(result), expected, "daily revenue")


def test_store_day_totals_across_batches_and_restart(spark):
    folder = _land("daily_sales", 3, reverse=True)
    out = tempfile.mkdtemp(prefix="store-day-")
    target, ckpt = f"{out}/t", f"{out}/c"
    jobs.store_day_totals(spark, read_stream(spark, folder, "daily_sales", max_files_per_trigger=1), target, ckpt)
    _resend(folder, "daily_sales", 2)
    result = jobs.store_day_totals(
        spark, read_stream(spark, folder, "daily_sales", max_files_per_trigger=1), target, ckpt
    )
    expected = duck_rows(reference_sql.render("streaming_store_day_totals"), data_dir("odd"))
    assert_same(spark_rows(result), expected, "store-day totals")


def test_merchant_status_after_several_batches(spark):
    from cohortlens.plans.report import prepare
    from cohortlens.sources.tables import TableSource

    folder = _land("daily_sales", 3)
    out = tempfile.mkdtemp(prefix="status-")
    src = TableSource(data_dir("odd"))
    result = jobs.merchant_status(
        spark,
        read_stream(spark, folder, "daily_sales", max_files_per_trigger=1),
        prepare(src.read(spark, "roster")),
        src.read(spark, "stores"),
        f"{out}/t",
        f"{out}/c",
    )
    expected = duck_rows(reference_sql.render("streaming_merchant_status"), data_dir("odd"))
    assert_same(spark_rows(result), expected, "merchant status")


def test_merchant_status_keeps_only_the_days_of_its_window(spark):
    folder, out = tempfile.mkdtemp(prefix="landing-status-"), tempfile.mkdtemp(prefix="status-")
    # Made-up sales: the second file moves the latest day on by a row that doesn't count, the third is late.
    for i, (store, day, trx) in enumerate([(1, 20, 9), (2, 26, 9), (1, 21, 30)]):
        row = {"store_id": store, "outlet_id": None, "sales_date": dt.date(2024, 3, day), "is_paid": 1, "trx_count": trx, "sales_amount": 0}
        schema = pq.read_schema(os.path.join(data_dir("odd"), "daily_sales.parquet"))
        row["recap_at"] = dt.datetime(2024, 3, 31, tzinfo=dt.UTC)
        pq.write_table(pa.Table.from_pylist([row], schema=schema), f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    prepared = spark.createDataFrame([(1, "one")], "store_id long, url_id string")
    stores = spark.createDataFrame([(1, "one"), (2, "two")], "id long, url_id string")
    stream = read_stream(spark, folder, "daily_sales", file_glob="*.parquet", max_files_per_trigger=1)
    result = jobs.merchant_status(spark, stream, prepared, stores, f"{out}/t", f"{out}/c")
    # Days 19 to 26: one row each on the 20th and 21st, six days without.
    assert [tuple(r) for r in result.collect()] == [("one", 6, 4.88, "Non active")]
    kept = spark.read.parquet(f"{out}/t_day_stats")
    assert kept.agg({"sales_date": "min"}).first()[0] == dt.date(2024, 3, 20)
    assert kept.select("batch").distinct().count() == 2
    assert not os.path.exists(f"{out}/c/state")
