-- Per outlet: trading days, transactions, first and last day (DuckDB SQL).
WITH ${recap_ctes}
SELECT store_id, outlet_id,
       CAST(COUNT(DISTINCT sales_date) FILTER (WHERE trx_count > 0) AS INTEGER) AS trading_days,
       CAST(COALESCE(SUM(trx_count), 0) AS BIGINT) AS total_trx,
       MIN(sales_date) AS first_day, MAX(sales_date) AS last_day
FROM cp WHERE outlet_id IS NOT NULL GROUP BY 1, 2
