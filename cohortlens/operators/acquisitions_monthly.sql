-- New paying stores per month and channel (DuckDB SQL).
WITH ${payments_ctes}
SELECT strftime(paid_date, '%Y-%m') AS month, channel_code, COUNT(*) AS new_stores FROM first_pay GROUP BY 1, 2
