-- New paying stores of the roster months missing from the roster (DuckDB SQL).
WITH ${payments_ctes}
SELECT store_id, paid_date, invoice_no, channel_code FROM first_pay
WHERE strftime(paid_date, '%Y-%m') BETWEEN '${first_month}' AND '${last_month}'
  AND store_id NOT IN (SELECT store_id FROM roster WHERE store_id IS NOT NULL)
