"""Inputs as they arrive: sheet exports with notes, feeds in several files or none, empty reruns, impossible months."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cohortlens import cli, queries
from cohortlens.operators import activity, recap
from cohortlens.plans import recap_merge
from cohortlens.plans.report import prepare
from cohortlens.sources import sinks
from cohortlens.sources.schemas import ROSTER
from cohortlens.sources.tables import TableSource, read_csv, read_roster_csv, with_sheet_headers
from tests import golden
from tests.compare import assert_same, data_dir, spark_rows

STREAMS = [name for name in dir(queries) if name.startswith("streaming_")]


def _sheet(folder):
    """A made-up sheet export: a quoted note over two lines, and a column the schema doesn't have."""
    names = [f.name for f in ROSTER.fields]
    first, second = dict.fromkeys(names, ""), dict.fromkeys(names, "")
    first |= {"period": "2024-01", "store_id": "1.0", "url_id": "a", names[-1]: '"said ""call, later""\n7,x"'}
    second |= {"period": "2024-01", "store_id": "2", "url_id": "b"}
    path = os.path.join(folder, "roster.csv")
    with open(path, "w") as f:
        for row in (dict(zip(names, names)) | {"region": "region"}, first | {"region": "north"}, second | {"region": "south"}):
            f.write(",".join(row.values()) + "\n")
    return path


def test_sheet_export_keeps_quoted_notes_and_extra_columns(spark):
    rows = read_roster_csv(spark, _sheet(tempfile.mkdtemp())).orderBy("store_id").collect()
    assert [(r["store_id"], r["url_id"], r["region"]) for r in rows] == [(1, "a", "north"), (2, "b", "south")]


def test_exported_texts_come_back_unchanged(spark):
    """Made-up cells that CSV files get wrong easily; an empty text comes back as NULL."""
    texts = ['a"b', '"', '"a",b', "x\ny", "x\r\ny", "x\ry", "\\", 'a\\"', " lead", "trail ", "  ", "#c", None, "", "\t", "é文", '\n"']
    path = tempfile.mkdtemp() + "/sheet.csv"
    rows = spark.createDataFrame(list(enumerate(texts)), "store_id int, note string").repartition(3)
    assert sinks.export_csv(rows, path, {"note": "Note"}) == len(texts)
    assert {int(r["store_id"]): r["Note"] for r in read_csv(spark, path).collect()} == {i: t or None for i, t in enumerate(texts)}


def test_sheet_headers_become_column_names(spark):
    sheet = spark.createDataFrame([("2024-01", "1/2/2024", 3, "later")], ["Periode", "On Board Date", "store_id", "Follow Up"])
    assert with_sheet_headers(sheet).columns == ["period", "onboard_date", "store_id", "follow_up"]


def test_cohorts_without_store_ids_keep_their_rows(spark):
    names = [f.name for f in ROSTER.fields]
    sheet = [dict(payment_date="2024-01", store_id=9), dict(payment_date="2024-02"), dict(payment_date="2024-02")]
    prepared = prepare(spark.createDataFrame([tuple(r.get(n) for n in names) for r in sheet], ROSTER))
    sales = golden.daily_sales(spark)
    weeks = recap.cohort_retention_weekly(prepared, recap.current_paid_rows(sales), dt.date(2024, 2, 14)).where("cohort = '2024-02'")
    assert [tuple(r) for r in weeks.orderBy("week_index").collect()] == [("2024-02", 0, 0, 0, None), ("2024-02", 1, 0, 0, None)]
    assert sorted(map(tuple, recap.roster_without_sales(prepared, sales).collect())) == [("2024-01", 1, 0), ("2024-02", 0, 0)]


def test_report_from_a_sheet_carries_its_columns(spark):
    out = tempfile.mkdtemp()
    sheet = _sheet(out)
    args = ["report", "--tables", data_dir("sf0.001"), "--table", f"roster={sheet}", "--out", f"{out}/job", "--as-of", "2024-03-31"]
    assert cli.main(args) == 0
    summary = spark.read.parquet(f"{out}/job/merchant_summary")
    assert {r["region"] for r in summary.collect()} == {"north", "south"}


def test_streams_read_folders_of_files_and_empty_feeds(spark):
    parts, empty = tempfile.mkdtemp(), tempfile.mkdtemp()
    for table in ("daily_sales", "payments", "roster", "stores"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{parts}/{table}.parquet")
        if table in ("roster", "stores"):
            rows.write.parquet(f"{empty}/{table}.parquet")
        else:
            os.mkdir(f"{empty}/{table}.parquet")
    for name in STREAMS:
        job = getattr(queries, name)
        assert_same(spark_rows(job(spark, parts)), spark_rows(job(spark, data_dir("sf0.001"))), name)
        assert job(spark, empty).count() == 0, name


def test_replaced_dates_without_rows_are_emptied(spark):
    path = f"{tempfile.mkdtemp()}/history"
    one, two = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = spark.createDataFrame([(1, one), (2, two)], "n int, day date")
    sinks.replace_partitions(rows, path, ["n", "day"], "day", [one, two])
    sinks.replace_partitions(rows.limit(0), path, ["n", "day"], "day", [one])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, two)]


def test_merge_reads_only_touched_days(spark):
    path = f"{tempfile.mkdtemp()}/current"
    sales = TableSource(data_dir("sf0.001")).read(spark, "daily_sales")
    recap_merge.merge_into(spark, sales, path)
    day = sales.agg(F.max("sales_date")).first()[0]
    touched = sinks.in_partitions_of(recap.keyed_rows(sales.where(F.col("sales_date") == F.lit(day))), "sales_date")
    files = spark.read.parquet(path).where(touched).select(F.input_file_name().alias("f")).distinct().collect()
    plan = spark.read.parquet(path).where(touched)._jdf.queryExecution().toString()
    assert files and all(f"sales_date={day}" in r["f"] for r in files)
    assert f"sales_date#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rows_of_one_store_go_to_many_tasks(spark):
    sales = spark.range(4000).select(
        F.lit(1).cast("long").alias("store_id"), F.col("id").alias("outlet_id"), F.lit(dt.date(2024, 3, 5)).alias("sales_date"),
        F.lit(1).alias("is_paid"), F.lit(3).cast("long").alias("trx_count"),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        paid = activity.paid_sales(sales, golden.stores(spark), prepare(golden.roster(spark)), golden.AS_OF)
        sizes = [r["n"] for r in paid.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 4000 and max(sizes) < 2500
