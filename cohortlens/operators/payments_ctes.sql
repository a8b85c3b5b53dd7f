-- Shared CTEs of the payment queries (DuckDB SQL): one row per invoice and
-- each store's first payment (earliest date, then smallest invoice id).
dedup AS (SELECT DISTINCT * FROM payments),
first_pay AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY paid_date, invoice_id) AS rn
        FROM dedup WHERE store_id IS NOT NULL AND paid_date IS NOT NULL
    ) WHERE rn = 1
)
