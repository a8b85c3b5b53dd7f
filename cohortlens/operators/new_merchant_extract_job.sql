-- Stores whose first payment falls in the 3 months up to the end date (DuckDB SQL).
WITH ${payments_ctes}
SELECT strftime(${end_date}, '%Y-%m') AS period, store_id, invoice_id, invoice_no, billing_no, plan_code,
       channel_code, paid_date, strftime(paid_date, '%Y-%m') AS payment_date
FROM first_pay
WHERE paid_date BETWEEN CAST(${end_date} - INTERVAL 3 MONTH AS DATE) AND ${end_date}
