"""Declared schemas of the input tables.

Readers cast every source to these schemas by column name, so a file exported
with slightly different physical types (for example ids as doubles from a
spreadsheet) still loads into the same logical table.
"""

from __future__ import annotations

from pyspark.sql import types as T

ROSTER = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("billing_no", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("data_channel", T.StringType()),
        T.StructField("url_id", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("expire_date", T.StringType()),
        T.StructField("activated_date", T.StringType()),
        T.StructField("product_count", T.LongType()),
        T.StructField("onboard_date", T.StringType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("is_test", T.BooleanType()),
    ]
)

DAILY_SALES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("outlet_id", T.LongType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("is_paid", T.IntegerType()),
        T.StructField("trx_count", T.LongType()),
        T.StructField("sales_amount", T.LongType()),
        T.StructField("recap_at", T.TimestampType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("billing_no", T.StringType()),
        T.StructField("plan_code", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("paid_date", T.DateType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("channel_code", T.StringType()),
    ]
)

CHANNELS = T.StructType(
    [
        T.StructField("channel_code", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_group", T.StringType()),
        T.StructField("is_paid_media", T.BooleanType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "roster": ROSTER,
    "stores": STORES,
    "daily_sales": DAILY_SALES,
    "payments": PAYMENTS,
    "channels": CHANNELS,
}

# Column order of the prepared roster: the sheet's columns with the onboarding
# date replaced by its month, then the cohort label.
PREPARED_ROSTER_COLUMNS = [
    "period",
    "invoice_no",
    "billing_no",
    "store_id",
    "data_channel",
    "url_id",
    "payment_date",
    "note",
    "expire_date",
    "activated_date",
    "product_count",
    "onboard_month",
    "cohort",
]

COHORT_REPORT_COLUMNS = [
    "collection_date",
    "cohort",
    "acquired",
    "total_onboard",
    "support_onboard",
    "regular_onboard",
    "late_onboard",
    "self_onboard",
    "not_onboarded",
    "active",
    "non_active",
    "active_by_product",
    "non_active_by_product",
    "not_found",
    "pct_onboard",
    "pct_active",
]

DAY_COLUMNS = [f"day_{i}" for i in range(1, 9)]

# Headers of the onboarding sheet -> our column names; other headers are kept
# as undeclared columns.
SHEET_HEADERS = {
    "Periode": "period",
    "No Invoice": "invoice_no",
    "No Billing": "billing_no",
    "Data Channel": "data_channel",
    "Payment Date": "payment_date",
    "Note": "note",
    "Expire Date": "expire_date",
    "Activated Date": "activated_date",
    "Number of Product": "product_count",
    "On Board Date": "onboard_date",
}

# Sheet labels used when the report tables are exported for the onboarding
# team: our column name -> the header the sheet has always carried.
SHEET_LABELS = {
    "daily_activity": {
        "url_id": "url_id",
        "sales_date": "date_trx_days",
        "trx_count": "Number of Transaction",
        "flag_low_sales": "flag_low_sales",
    },
    "merchant_summary": {
        "low_days": "no_active_day",
        "onboard_month": "On Board Date",
        "cohort": "acc_date",
        "period": "Periode",
        "invoice_no": "No Invoice",
        "billing_no": "No Billing",
        "data_channel": "Data Channel",
        "payment_date": "Payment Date",
        "note": "Note",
        "expire_date": "Expire Date",
        "activated_date": "Activated Date",
        "product_count": "Number of Product",
    },
    "cohort_report": {
        "collection_date": "Data Collection Date",
        "cohort": "acc_date",
        "acquired": "Store Acq",
        "total_onboard": "Total Onboard",
        "support_onboard": "total_onboard_by_support",
        "regular_onboard": "Reguler Onboard",
        "late_onboard": "Late Onboard",
        "self_onboard": "Self_onboard",
        "not_onboarded": "No Onboard Req",
        "active": "Active Merchant",
        "non_active": "Non Active Merchant",
        "active_by_product": "Active Merchant By Product",
        "non_active_by_product": "Non active Merchant By Product",
        "not_found": "Merchant Not Found",
        "pct_onboard": "% Onboard  Acq",
        "pct_active": "% Cohort Merchant",
    },
}
