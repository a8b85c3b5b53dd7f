-- Final rows, late rows and longest lag per sales day (DuckDB SQL).
WITH l AS (
    SELECT sales_date,
           CAST((DATE '1970-01-01' + CAST(floor((epoch(recap_at) + 25200) / 86400) AS INTEGER)) - sales_date AS INTEGER) AS lag
    FROM daily_sales WHERE sales_date IS NOT NULL
)
SELECT sales_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 1) AS late_rows, MAX(lag) AS max_lag_days
FROM l GROUP BY sales_date
