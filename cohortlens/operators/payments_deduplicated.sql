-- One row per invoice (DuckDB SQL).
WITH ${payments_ctes}
SELECT invoice_id, invoice_no, store_id, billing_no, plan_code, amount, paid_date, timezone('UTC', paid_at) AS paid_at, channel_code FROM dedup
