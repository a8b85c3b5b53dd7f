-- Current recap: latest restatement per store, outlet, day and paid flag (DuckDB SQL).
WITH ${recap_ctes}
SELECT store_id, outlet_id, sales_date, is_paid, trx_count, sales_amount, timezone('UTC', recap_at) AS recap_at FROM cur
