-- Store-days with several paid rows: outlets and exact copies (DuckDB SQL).
WITH r AS (
    SELECT * FROM daily_sales WHERE is_paid = 1 AND store_id IS NOT NULL AND sales_date IS NOT NULL
), a AS (
    SELECT store_id, sales_date, COUNT(*) AS rows, COUNT(DISTINCT outlet_id) AS outlets
    FROM r GROUP BY 1, 2 HAVING COUNT(*) > 1
), d AS (
    SELECT store_id, sales_date, COUNT(*) AS drows FROM (SELECT DISTINCT * FROM r) GROUP BY 1, 2
)
SELECT a.store_id, a.sales_date, a.rows, a.outlets, a.rows - d.drows AS exact_copies
FROM a JOIN d ON a.store_id = d.store_id AND a.sales_date = d.sales_date
