-- Zero-filled daily series with the low-sales flag (DuckDB SQL).
WITH ${ctes}
SELECT url_id, sales_date, CAST(trx_count AS BIGINT) AS trx_count, CAST(flag_low_sales AS INTEGER) AS flag_low_sales
FROM daily
