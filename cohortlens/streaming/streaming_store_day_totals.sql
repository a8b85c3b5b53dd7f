-- Final paid totals and outlet rows per store and day (DuckDB SQL).
WITH ${recap_ctes}
SELECT store_id, sales_date, CAST(t AS BIGINT) AS paid_trx, outlets FROM totals
