-- Invoices, revenue and paying stores per month and plan (DuckDB SQL).
WITH ${payments_ctes}
SELECT strftime(paid_date, '%Y-%m') AS month, plan_code, COUNT(*) AS invoices, CAST(SUM(amount) AS BIGINT) AS amount,
       COUNT(DISTINCT store_id) AS paying_stores
FROM dedup WHERE paid_date IS NOT NULL GROUP BY 1, 2
