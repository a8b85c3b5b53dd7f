"""Edge cases built from small made-up rows."""

import datetime as dt

from cohortlens.operators import identity, payments, roster
from cohortlens.sources.schemas import PAYMENTS, ROSTER, STORES


def _stores(spark, rows):
    return spark.createDataFrame([(i, u, f"s{i}", dt.datetime(2023, 1, 1), False) for i, u in rows], STORES)


def _roster(spark, rows):
    # Made-up sheet rows: (store_id, url_id, invoice_no, payment_date).
    full = [("2024-01", inv, None, s, None, u, pd, None, None, None, 1, None) for s, u, inv, pd in rows]
    return roster.prepare_roster(spark.createDataFrame(full, ROSTER))


def _payments(spark, rows):
    # Made-up invoices: (invoice_id, invoice_no, store_id, billing_no, paid_date).
    full = [
        (i, no, s, b, "BASIC-M", 100, d, dt.datetime.combine(d, dt.time()), "SOCIAL") for i, no, s, b, d in rows
    ]
    return spark.createDataFrame(full, PAYMENTS)


def test_directory_slug_twins_link_only_through_a_roster_row(spark):
    stores = _stores(spark, [(1, "twin"), (2, "twin"), (3, "solo"), (4, "other")])
    no_payments = _payments(spark, [])
    unlinked = identity.identity_groups(stores, no_payments, _roster(spark, [(4, "other", None, "2024-01")]))
    assert unlinked.count() == 0
    linked = identity.identity_groups(stores, no_payments, _roster(spark, [(3, "twin", None, "2024-01")]))
    got = {r["store_id"]: (r["group_id"], r["group_size"]) for r in linked.collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_billing_account_links_are_transitive(spark):
    stores = _stores(spark, [(1, "a"), (2, "b"), (3, "c"), (9, "z")])
    d = dt.date(2024, 1, 5)
    pays = _payments(spark, [(1, "I1", 1, "B1", d), (2, "I2", 2, "B1", d), (3, "I3", 2, "B2", d), (4, "I4", 3, "B2", d), (5, "I5", 7, "B2", d)])
    got = {r["store_id"]: (r["group_id"], r["group_size"]) for r in identity.identity_groups(stores, pays, _roster(spark, [])).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_mismatch_reports_each_issue_once_per_roster_row(spark):
    pays = _payments(
        spark,
        [
            (1, "INV-1", 10, None, dt.date(2024, 1, 3)),
            (2, "INV-1", 11, None, dt.date(2024, 2, 3)),
            (3, "INV-2", 12, None, dt.date(2024, 1, 9)),
        ],
    )
    rows = _roster(
        spark,
        [(10, "a", "INV-1", "2024-01"), (10, "a", "INV-1", "2024-01"), (12, "b", "INV-2", "2024-01"), (5, "c", "INV-9", None)],
    )
    got = sorted((r["invoice_no"], r["issue"]) for r in payments.roster_payment_mismatch(rows, pays).collect())
    assert got == sorted(
        [
            ("INV-1", "store_differs"),
            ("INV-1", "month_differs"),
            ("INV-1", "store_differs"),
            ("INV-1", "month_differs"),
            ("INV-9", "invoice_missing"),
        ]
    )
