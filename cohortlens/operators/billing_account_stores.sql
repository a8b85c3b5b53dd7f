-- Billing accounts paying for more than one store (DuckDB SQL).
WITH ${payments_ctes}
SELECT billing_no, COUNT(DISTINCT store_id) AS stores, list_sort(list_distinct(list(store_id))) AS store_ids,
       CAST(SUM(amount) AS BIGINT) AS amount
FROM dedup WHERE billing_no IS NOT NULL GROUP BY billing_no HAVING COUNT(DISTINCT store_id) > 1
