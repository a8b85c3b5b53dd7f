"""Jobs: writes, appends, reruns, backfills, ingest, MERGE and source round trips."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.operators import recap
from cohortlens.plans import backfill, ingest, jobs, recap_merge
from cohortlens.plans.report import build_report
from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS, ROSTER
from cohortlens.sources.tables import TableSource, read_jdbc, read_roster_csv
from tests import golden
from tests.compare import assert_same, data_dir, spark_rows


def _source():
    return TableSource(data_dir("sf0.001"))


def test_cohort_job_writes_three_tables_and_appends(spark):
    root = tempfile.mkdtemp(prefix="job-")
    as_of = dt.date(2024, 3, 31)
    first = jobs.run_cohort_job(spark, _source(), root, as_of)
    src = _source()
    plan = build_report(src.read(spark, "roster"), src.read(spark, "daily_sales"), src.read(spark, "stores"), as_of)
    assert_same(spark_rows(spark.read.parquet(first.outputs.daily_activity)), spark_rows(plan.daily_activity), "daily")
    summary = spark.read.parquet(first.outputs.merchant_summary)
    assert_same(spark_rows(summary), spark_rows(plan.merchant_summary.select(*summary.columns)), "summary")
    assert first.row_counts["daily_activity"] == plan.daily_activity.count()
    assert first.row_counts["cohort_report"] == plan.cohort_report().count()
    history = spark.read.parquet(first.outputs.cohort_report)
    assert sorted(history.columns) == sorted(COHORT_REPORT_COLUMNS)
    # Exports carry the sheet's headers; the summary's days are named by date.
    exported = spark.read.option("header", True).csv(f"{first.outputs.exports}/merchant_summary")
    assert "2024-03-24" in exported.columns and "acc_date" in exported.columns
    report_csv = spark.read.option("header", True).csv(f"{first.outputs.exports}/cohort_report")
    assert report_csv.columns[:3] == ["Data Collection Date", "acc_date", "Store Acq"]
    # A second run with the same date appends the snapshot again.
    jobs.run_cohort_job(spark, _source(), root, as_of, export=False)
    assert spark.read.parquet(first.outputs.cohort_report).count() == 2 * first.row_counts["cohort_report"]


def test_latest_period_job_uses_only_latest_period(spark):
    root = tempfile.mkdtemp(prefix="latest-")
    result = jobs.run_cohort_job(spark, _source(), root, dt.date(2024, 3, 31), latest_only=True, export=False)
    periods = spark.read.parquet(result.outputs.merchant_summary).select("period").distinct().collect()
    assert len(periods) == 1


def test_snapshot_rerun_replaces_only_its_date(spark):
    root = tempfile.mkdtemp(prefix="rerun-")
    as_of, other = dt.date(2024, 3, 31), dt.date(2024, 3, 24)
    jobs.run_cohort_job(spark, _source(), root, other, export=False)
    first = jobs.run_cohort_job(spark, _source(), root, as_of, export=False)
    history = first.outputs.cohort_report
    # A stopped run left a partial snapshot of as_of behind.
    spark.read.parquet(history).where(F.col("collection_date") == F.lit(as_of)).limit(1).write.mode("append").partitionBy(
        "collection_date"
    ).parquet(history + "_partial")
    partial = spark.read.parquet(history + "_partial").select(*COHORT_REPORT_COLUMNS)
    partial.write.mode("append").partitionBy("collection_date").parquet(history)
    before_other = spark_rows(spark.read.parquet(history).where(F.col("collection_date") == F.lit(other)))
    for _ in range(2):
        rows = jobs.run_snapshot_rerun(spark, _source(), root, as_of)
    expected = spark_rows(first.report.select(*COHORT_REPORT_COLUMNS))
    assert_same(spark_rows(rows), expected, "as_of snapshot")
    after = spark.read.parquet(history)
    assert_same(spark_rows(after.where(F.col("collection_date") == F.lit(other))), before_other, "other date")


def test_backfill_overlapping_ranges_keep_one_snapshot_per_date(spark):
    root = tempfile.mkdtemp(prefix="backfill-")
    backfill.run_backfill(spark, _source(), root, dt.date(2024, 3, 20), dt.date(2024, 3, 26))
    rows = backfill.run_backfill(spark, _source(), root, dt.date(2024, 3, 24), dt.date(2024, 3, 31))
    history = spark.read.parquet(f"{root}/cohort_report")
    per_date = history.groupBy("collection_date", "cohort").count()
    assert per_date.where(F.col("count") > 1).count() == 0
    assert history.select("collection_date").distinct().count() == 12
    src = _source()
    for d in (dt.date(2024, 3, 20), dt.date(2024, 3, 27)):
        single = build_report(
            src.read(spark, "roster"), src.read(spark, "daily_sales"), src.read(spark, "stores"), d
        ).cohort_report()
        assert_same(
            spark_rows(history.where(F.col("collection_date") == F.lit(d)).select(*COHORT_REPORT_COLUMNS)),
            spark_rows(single),
            str(d),
        )
    assert rows.select("collection_date").distinct().count() == 8


def test_roster_ingest_quarantines_failing_rows(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    folder = tempfile.mkdtemp(prefix="roster-")
    # Made-up sheet rows, each failing a different check.
    rows = [
        ("2024-01", "INV/1", "B1", 1, "SOCIAL", "a", "2024-01", None, None, None, 3, "3/1/2024"),
        ("2024-01", None, None, None, None, "  ", "2024-13", None, None, None, -1, "31/02/2024"),
        ("2024-01", None, None, 2, None, "b", None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    spark.createDataFrame(rows, ROSTER).write.parquet(os.path.join(folder, "roster.parquet"))
    validated = ingest.run_roster_ingest(spark, TableSource(folder), root)
    reasons = {r["url_id"]: r["reasons"] for r in validated.collect()}
    assert reasons == {
        "a": [],
        "  ": ["no_slug", "no_store_id", "bad_payment_date", "bad_onboard_date", "bad_product_count"],
        "b": ["bad_payment_date", "bad_product_count"],
    }
    assert spark.read.parquet(f"{root}/roster_quarantine").count() == 2


def test_recap_merge_any_batches_any_order(spark):
    sales = TableSource(data_dir("odd")).read(spark, "daily_sales")
    expected = spark_rows(recap.current_recap(sales))
    a, b = sales.randomSplit([0.5, 0.5], seed=3)
    target = tempfile.mkdtemp(prefix="merge-") + "/current"
    for batch in (b, a, b):
        recap_merge.merge_into(spark, batch, target)
    got = spark.read.parquet(target).select(*recap.RECAP_COLUMNS)
    assert_same(spark_rows(got), expected, "merged")


def test_roster_csv_round_trip_with_float_ids(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/roster"
    df = golden.roster(spark)
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).withColumn(
        "store_id", F.concat(F.col("store_id"), F.lit(".0"))
    )
    text.write.option("header", True).csv(path)
    back = read_roster_csv(spark, path)
    assert_same(spark_rows(back), spark_rows(df), "roster csv")


def test_jdbc_source_reads_in_parallel(spark):
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"
    sales = golden.daily_sales(spark)
    sales.write.format("jdbc").option("url", url).option("dbtable", "daily_sales").option(
        "driver", "org.apache.derby.jdbc.EmbeddedDriver"
    ).save()
    from cohortlens.sources.schemas import DAILY_SALES

    back = read_jdbc(
        spark,
        url,
        "daily_sales",
        DAILY_SALES,
        partition_column="store_id",
        lower_bound=1,
        upper_bound=10,
        num_partitions=3,
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    assert back.rdd.getNumPartitions() == 3
    assert_same(spark_rows(back), spark_rows(sales), "jdbc")
    pushed = back.where(F.col("is_paid") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in pushed and "is_paid" in pushed.split("PushedFilters")[1][:200].lower()
