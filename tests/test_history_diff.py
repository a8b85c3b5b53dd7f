"""The history diff equals a row-by-row computation on a small built history."""

import datetime as dt

from cohortlens.functions.numeric import round_half_even
from cohortlens.operators import cohort
from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 5)
METRICS = cohort.HISTORY_METRICS


def _row(date, name, base, pct_onboard, pct_active, nulls=()):
    values = {m: base + i for i, m in enumerate(METRICS) if not m.startswith("pct_")}
    values.update(pct_onboard=pct_onboard, pct_active=pct_active)
    for m in nulls:
        values[m] = None
    return (date, name, *[values[m] for m in METRICS])


# The oldest snapshot must be ignored; the two latest differ in membership,
# NULL metrics, and shares whose plain difference is not a two-decimal value.
HISTORY = [
    _row(D1, "2023-10", 100, 10.0, 10.0),
    _row(D1, "gone-early", 1, 1.0, 1.0),
    _row(D2, "2023-10", 5, 33.33, 12.5),
    _row(D2, "2023-11", 7, 50.0, 20.0, nulls=("active", "pct_active")),
    _row(D2, "dropped", 3, 1.11, 2.22),
    _row(D3, "2023-10", 6, 12.5, 33.33),
    _row(D3, "2023-11", 9, 50.0, 0.1, nulls=("late_onboard",)),
    _row(D3, "new", 2, 0.0, 100.0),
]


def _expected():
    by = {(r[0], r[1]): dict(zip(METRICS, r[2:])) for r in HISTORY}
    names = {n for d, n in by if d in (D2, D3)}
    out = set()
    for n in names:
        now, before = by.get((D3, n)), by.get((D2, n))
        presence = "both" if now and before else ("only_latest" if now else "only_previous")
        changes = []
        for m in METRICS:
            a = now and now[m]
            b = before and before[m]
            if a is None or b is None:
                changes.append(None)
            elif m.startswith("pct_"):
                changes.append(round((a - b) * 100) / 100)
            else:
                changes.append(a - b)
        out.add((n, D3, D2, presence, *changes))
    return out


def test_history_diff_matches_row_by_row(spark):
    history = spark.createDataFrame(HISTORY, COHORT_REPORT_COLUMNS)
    history = history.select(*COHORT_REPORT_COLUMNS)
    got = {tuple(r) for r in cohort.report_history_diff(history).collect()}
    assert got == _expected()


def test_history_diff_with_one_snapshot_has_no_changes(spark):
    history = spark.createDataFrame([r for r in HISTORY if r[0] == D3], COHORT_REPORT_COLUMNS)
    rows = cohort.report_history_diff(history).collect()
    assert {r["cohort"] for r in rows} == {"2023-10", "2023-11", "new"}
    for r in rows:
        assert r["date_previous"] is None and r["presence"] == "only_latest"
        assert all(r[f"{m}_change"] is None for m in METRICS)


def test_share_change_rounds_like_the_report(spark):
    df = spark.createDataFrame([(12.5 - 33.33,)], ["d"])
    assert df.select(round_half_even(df["d"])).first()[0] == -20.83
