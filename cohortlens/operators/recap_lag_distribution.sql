-- Recap rows by days from sales day to the local (UTC+7) recap day (DuckDB SQL).
SELECT CAST((DATE '1970-01-01' + CAST(floor((epoch(recap_at) + 25200) / 86400) AS INTEGER)) - sales_date AS INTEGER) AS lag_days,
       COUNT(*) AS rows
FROM daily_sales WHERE sales_date IS NOT NULL GROUP BY 1
