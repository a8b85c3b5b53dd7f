"""First sales, lasting drops, the price of plans, the call list and the sheet update on hand-worked rows."""

import datetime as dt
import random

import pytest

from cohortlens.operators import recap, subscriptions
from cohortlens.operators.followup import missing_sheet_rows
from cohortlens.operators.starting_and_stopping import lasting_trade_drops, time_to_first_sale
from cohortlens.plans import status_history
from cohortlens.sources.schemas import CHANNELS, DAILY_SALES, STORES
from cohortlens.sources.tables import TableSource
from tests.test_subscriptions import collected, day, payments, roster, sales


def _stores(spark, slugs):
    columns = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in STORES.fields if f.name not in ("id", "url_id")]
    return spark.createDataFrame(list(slugs.items()), "id long, url_id string").selectExpr("id", "url_id", *columns)


def test_time_to_first_sale(spark):
    channels = spark.createDataFrame([("ADS", "Ads", "Paid", True)], CHANNELS)
    paid = payments(
        spark,
        (1, 1, "A-M", 1, "2024-01-01", "ADS"), (2, 2, "A-M", 1, "2024-01-02", "ADS"), (3, 3, "A-M", 1, "2024-01-08", "ADS"),
        (4, 4, "A-M", 1, "2023-12-31", "ADS"), (5, 5, "A-M", 1, "2024-01-10", "gone"),
    )
    # Store 1 sold before it paid and starts on day 3; store 2 never does; store 3 is watched for two more days.
    trade = sales(spark, (1, "2023-12-30", 5), (1, "2024-01-03", 0), (1, "2024-01-04", 1), (2, "2024-01-11", 9), (4, "2024-01-01", 1))
    got = time_to_first_sale(paid, channels, recap.current_paid_rows(trade), day("2024-01-01"), day("2024-01-10"))
    assert collected(got.where("channel_group is null")) == [(None, 0, 1, 0, 1.0)]
    rows = sorted(tuple(r)[1:] for r in got.where("channel_group = 'Paid'").collect())
    assert rows == [(d, 3 if d < 3 else 2 if d == 3 else 1, int(d == 3), 1.0 if d < 3 else 0.5) for d in range(9)]


def _best_split(series, min_days=14):
    """The least sum of squares over all splits, tried one by one."""
    def loss(part):
        return sum((x - sum(part) / len(part)) ** 2 for x in part)

    options = [(round(loss(series[:i]) + loss(series[i:]), 6), i) for i in range(min_days, len(series) - min_days + 1)]
    least, at = min(options, default=(0, None))
    if at is None:
        return None
    before, after = sum(series[:at]) / at, sum(series[at:]) / (len(series) - at)
    return (at, before, after) if before > 0 and after <= before / 2 and before - after >= (least / len(series)) ** 0.5 else None


def test_lasting_drops_equal_trying_every_split(spark):
    rng, first = random.Random(3), day("2024-01-01")
    stores = {0: [5] + [0] * 59, 1: [20] * 30 + [3] * 30, 2: [3] * 30 + [20] * 30, 3: [9] * 14 + [1] * 13, 4: [8, 0] * 7 + [0] * 14}
    for i in range(5, 40):
        level = rng.choice([2, 10, 40])
        stores[i] = [level + 1] + [rng.choice([0, level, 2 * level]) // (1 + (d > 25) * rng.choice([1, 3])) for d in range(rng.choice([20, 45, 59]))]
    last = first + dt.timedelta(days=59)
    begins = {s: 60 - len(series) for s, series in stores.items()}  # every series ends on the last day
    rows = [(s, None, first + dt.timedelta(days=begins[s] + i), 1, x, None, None) for s, series in stores.items() for i, x in enumerate(series) if x]
    got = {r["store_id"]: r for r in lasting_trade_drops(spark.createDataFrame(rows, DAILY_SALES), first, last).collect()}
    expected = {s: split for s, series in stores.items() if (split := _best_split(series))}
    assert set(got) == set(expected) and len(got) > 5
    for s, (at, before, after) in expected.items():
        assert got[s]["drop_day"] == first + dt.timedelta(days=begins[s] + at)
        assert (got[s]["mean_before"], got[s]["mean_after"]) == pytest.approx((before, after))


def test_medians_with_ties_and_few_rows(spark):
    rng = random.Random(5)
    groups = {"a": [1.0], "b": [1.0, 4.0], "c": [7.0] * 900 + [8.0] * 900, "d": [rng.random() for _ in range(20_000)], "e": [1.0, 2.0, 9.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = dict(map(tuple, subscriptions.exact_medians(rows, ["k"], "v").collect()))
    middle = sorted(groups["d"])[9_999:10_001]
    assert got == {"a": 1.0, "b": 2.5, "c": 7.5, "d": sum(middle) / 2, "e": 2.0}


def test_sheet_rows_are_added_once(spark):
    stores = _stores(spark, {i: f"shop-{i}" for i in (1, 2, 3)})
    paid = payments(
        spark, (1, 1, "A-M", 1, "2023-10-31", "ADS"), (2, 2, "A-Y", 1, "2023-11-01"), (3, 3, "A-M", 1, "2023-11-02"), (4, 9, "GIFT", 1, "2023-11-03"),
    )
    sheet = roster(spark, {"store_id": 2}, {"invoice_no": "INV3"}, {})
    added = missing_sheet_rows(sheet, paid, stores, day("2023-11-30"))
    assert collected(added, "store_id", "url_id", "data_channel", "payment_date", "expire_date", "note") == [
        (1, "shop-1", "ADS", "2023-10", "30/11/2023", None), (9, None, None, "2023-11", None, None),
    ]
    assert missing_sheet_rows(sheet.unionByName(added), paid, stores, day("2023-11-30")).isEmpty()


def test_status_history_is_corrected_once(spark, tmp_path):
    """Two days' sales are known at first; one more busy day and a day outside the range are recorded late."""
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first, last, known_at = day("2024-01-08"), day("2024-01-10"), dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    on_time = [(1, "2024-01-0%d" % d, 20) for d in range(1, 8)] + [(2, "2024-01-08", 50)]
    late = [(1, "2024-01-09", 80, 240), (2, "2023-12-01", 9, 240)]
    sales(spark, *on_time, *late).write.parquet(f"{tables}/daily_sales.parquet")
    roster(spark, {"store_id": 1, "url_id": "a"}, {"store_id": 2, "url_id": "b"}).write.parquet(f"{tables}/roster.parquet")
    _stores(spark, {1: "a", 2: "b"}).write.parquet(f"{tables}/stores.parquet")
    run = (spark, TableSource(tables), out, first, last, known_at)
    status_history.store_history(*run)
    before = collected(status_history.read_history(spark, out))
    changes = collected(status_history.refresh_history(*run))
    assert {(c[0], c[1], c[2] - c[3]) for c in changes} == {("a", day("2024-01-09"), 1), ("a", last, 1)}
    after = collected(status_history.read_history(spark, out))
    assert len(after) == len(before) == 6 and len(set(after) - set(before)) == 2
    assert collected(status_history.refresh_history(*run)) == changes and collected(status_history.read_history(spark, out)) == after
    status_history.store_history(*run[:-1], dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert collected(status_history.read_history(spark, out)) == after
