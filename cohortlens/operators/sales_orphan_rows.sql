-- Daily recap rows naming stores missing from the directory (DuckDB SQL).
SELECT sales_date, COUNT(*) AS orphan_rows, COUNT(DISTINCT store_id) AS orphan_stores
FROM daily_sales d
WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.id = d.store_id)
GROUP BY sales_date
