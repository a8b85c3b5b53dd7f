-- Prepared roster: blank rows dropped, onboarding month, verbatim cohort (DuckDB SQL).
WITH ${ctes}
SELECT period, invoice_no, billing_no, store_id, data_channel, url_id, payment_date, note,
       expire_date, activated_date, product_count, onboard_month, cohort
FROM selected
