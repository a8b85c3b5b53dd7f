-- Paid transactions and trading member stores per cohort and month (DuckDB SQL).
WITH ${ctes}, ${recap_ctes},
mem AS (SELECT DISTINCT cohort, store_id FROM prepared WHERE cohort IS NOT NULL AND store_id IS NOT NULL),
sm AS (
    SELECT store_id, strftime(sales_date, '%Y-%m') AS month, SUM(t) AS trx,
           MAX(CASE WHEN t > 0 THEN 1 ELSE 0 END) AS traded
    FROM totals GROUP BY 1, 2
)
SELECT mem.cohort, sm.month, CAST(SUM(sm.traded) AS BIGINT) AS trading_stores, CAST(SUM(sm.trx) AS BIGINT) AS total_trx
FROM mem JOIN sm ON sm.store_id = mem.store_id GROUP BY 1, 2
