-- Shared CTEs of the recap queries (DuckDB SQL): the current recap (latest
-- restatement per key), its paid rows, and store-day paid totals.
cur AS (
    SELECT store_id, outlet_id, sales_date, is_paid, trx_count, sales_amount, recap_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY store_id, outlet_id, sales_date, is_paid
            ORDER BY recap_at DESC NULLS LAST, trx_count DESC NULLS LAST, sales_amount DESC NULLS LAST) AS rn
        FROM daily_sales
        WHERE store_id IS NOT NULL AND sales_date IS NOT NULL AND is_paid IS NOT NULL
    ) WHERE rn = 1
),
cp AS (SELECT * FROM cur WHERE is_paid = 1),
totals AS (
    SELECT store_id, sales_date, SUM(COALESCE(trx_count, 0)) AS t, COUNT(*) AS outlets
    FROM cp GROUP BY store_id, sales_date
)
