-- Recap keys whose count was restated, with first and last counts (DuckDB SQL).
WITH k AS (
    SELECT DISTINCT * FROM daily_sales
    WHERE store_id IS NOT NULL AND sales_date IS NOT NULL AND is_paid IS NOT NULL
), w AS (
    SELECT *,
           first_value(trx_count) OVER (PARTITION BY store_id, outlet_id, sales_date, is_paid
                                        ORDER BY recap_at ASC NULLS FIRST, trx_count ASC NULLS FIRST) AS fc,
           first_value(trx_count) OVER (PARTITION BY store_id, outlet_id, sales_date, is_paid
                                        ORDER BY recap_at DESC NULLS LAST, trx_count DESC NULLS LAST,
                                                 sales_amount DESC NULLS LAST) AS lc
    FROM k
)
SELECT store_id, outlet_id, sales_date, is_paid, COUNT(*) AS versions, any_value(fc) AS first_count,
       any_value(lc) AS last_count
FROM w GROUP BY store_id, outlet_id, sales_date, is_paid
HAVING COUNT(DISTINCT trx_count) + MAX(CASE WHEN trx_count IS NULL THEN 1 ELSE 0 END) >= 2
