"""Approximate queries stay within their error bounds of the exact answers."""

import math

from cohortlens import queries, reference_sql
from tests.compare import data_dir, duck


def test_trading_stores_by_day_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {r["sales_date"]: r["trading_stores"] for r in queries.approx_trading_stores_by_day(spark, d).collect()}
    exact = dict(
        duck(d)
        .execute(
            "SELECT sales_date, COUNT(DISTINCT store_id) FROM daily_sales "
            "WHERE is_paid = 1 AND store_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_heavy_stores_thresholds_and_shares(spark):
    d = data_dir("sf0.01")
    got = {r["store_id"]: r["est_share"] for r in queries.approx_heavy_stores(spark, d).collect()}
    rows = duck(d).execute(
        "SELECT store_id, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM daily_sales "
        "WHERE is_paid = 1 AND store_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    share = dict(rows)
    for store, s in share.items():
        if s >= 0.01:
            assert store in got
        if s < 0.005:
            assert store not in got
    for store, est in got.items():
        assert abs(est - share[store]) <= 0.1 * share[store]


def test_avg_trx_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    got = {r["cohort"]: (r["p50"], r["p90"]) for r in queries.approx_avg_trx_quantiles(spark, d).collect()}
    summary_sql = reference_sql.render("merchant_summary")
    values: dict[str, list[float]] = {}
    for cohort, v in duck(d).execute(f"SELECT cohort, avg_trx FROM ({summary_sql}) WHERE cohort IS NOT NULL").fetchall():
        values.setdefault(cohort, []).append(v)
    assert set(got) == set(values)
    for cohort, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[cohort]):
            exact = next(x for x in vals if sum(v <= x for v in vals) >= q * n)
            rank_ok = abs(sum(v <= est for v in vals) - q * n) <= 0.01 * n + 1
            close = math.isclose(est, exact, rel_tol=0.05) or est == exact
            assert rank_ok or close, (cohort, q, est, exact)
