-- Longest run of consecutive low days per store in [first, last] (DuckDB SQL).
WITH ${recap_ctes},
t AS (SELECT store_id, sales_date, t FROM totals WHERE sales_date BETWEEN ${first} AND ${last}),
s AS (SELECT DISTINCT store_id FROM t),
g AS (
    SELECT s.store_id, CAST(d.d AS DATE) AS day
    FROM s, generate_series(CAST(${first} AS TIMESTAMP), CAST(${last} AS TIMESTAMP), INTERVAL 1 DAY) d(d)
),
x AS (
    SELECT g.store_id, g.day, COALESCE(t.t, 0) <= 8 AS low
    FROM g LEFT JOIN t ON t.store_id = g.store_id AND t.sales_date = g.day
),
runs AS (
    SELECT store_id, day, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS grp
    FROM x WHERE low
),
r AS (SELECT store_id, MIN(day) AS start, COUNT(*) AS len FROM runs GROUP BY store_id, grp),
best AS (SELECT store_id, MAX(len) AS len, arg_min(start, (-len, start)) AS start FROM r GROUP BY store_id)
SELECT s.store_id, CAST(COALESCE(best.len, 0) AS INTEGER) AS longest_low_streak, best.start AS streak_start
FROM s LEFT JOIN best ON best.store_id = s.store_id
