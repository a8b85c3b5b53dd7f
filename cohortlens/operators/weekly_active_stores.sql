-- Weekly trading stores, transactions and paid rows (DuckDB SQL).
WITH ${recap_ctes}
SELECT CAST(date_trunc('week', sales_date) AS DATE) AS week_start,
       COUNT(DISTINCT store_id) FILTER (WHERE trx_count > 0) AS trading_stores,
       CAST(SUM(trx_count) AS BIGINT) AS total_trx, COUNT(*) AS paid_rows
FROM cp GROUP BY 1
