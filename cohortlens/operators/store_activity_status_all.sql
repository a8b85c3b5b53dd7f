-- 8-day status of every directory store from current daily totals (DuckDB SQL).
WITH ${recap_ctes},
w AS (SELECT store_id, sales_date, t FROM totals WHERE sales_date BETWEEN ${start} AND ${as_of}),
g AS (
    SELECT s.id AS store_id, CAST(d.d AS DATE) AS day
    FROM stores s, generate_series(CAST(${start} AS TIMESTAMP), CAST(${as_of} AS TIMESTAMP), INTERVAL 1 DAY) d(d)
),
x AS (SELECT g.store_id, COALESCE(w.t, 0) AS t FROM g LEFT JOIN w ON w.store_id = g.store_id AND w.sales_date = g.day)
SELECT store_id, CAST(COUNT(*) FILTER (WHERE t <= 8) AS INTEGER) AS low_days,
       round_even(SUM(t) / 8 * 100, 0) / 100 AS avg_trx,
       CASE WHEN COUNT(*) FILTER (WHERE t <= 8) >= 4 THEN 'Non active' ELSE 'Active' END AS status
FROM x GROUP BY store_id
