-- Final invoices and amount per payment day, one row per invoice (DuckDB SQL).
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT paid_date, COUNT(DISTINCT invoice_id) AS invoices, CAST(SUM(amount) AS BIGINT) AS amount
FROM d WHERE paid_date IS NOT NULL GROUP BY paid_date
