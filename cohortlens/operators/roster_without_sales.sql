-- Per cohort: member stores and those never trading (DuckDB SQL).
WITH ${ctes},
mem AS (SELECT DISTINCT cohort, store_id FROM prepared WHERE cohort IS NOT NULL),
tr AS (SELECT DISTINCT store_id FROM daily_sales WHERE is_paid = 1 AND trx_count > 0 AND store_id IS NOT NULL)
SELECT mem.cohort, COUNT(mem.store_id) AS merchants, COUNT(mem.store_id) FILTER (WHERE tr.store_id IS NULL) AS never_traded
FROM mem LEFT JOIN tr ON tr.store_id = mem.store_id GROUP BY 1
