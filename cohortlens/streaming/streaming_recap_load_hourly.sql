-- Final rows and paid transactions per UTC hour of recap time (DuckDB SQL).
SELECT CAST(date_trunc('hour', timezone('UTC', recap_at)) AS TIMESTAMP) AS hour_start, COUNT(*) AS rows,
       CAST(COALESCE(SUM(trx_count) FILTER (WHERE is_paid = 1), 0) AS BIGINT) AS paid_trx
FROM daily_sales GROUP BY 1
