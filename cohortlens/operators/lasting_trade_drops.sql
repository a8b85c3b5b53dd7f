-- The best split of each store's daily transactions in two levels, if the later one is far lower (DuckDB SQL).
WITH ${recap_ctes},
s AS (SELECT store_id, MIN(sales_date) AS begin FROM totals WHERE t > 0 AND sales_date BETWEEN ${first} AND ${last} GROUP BY store_id),
x AS (
    SELECT g.store_id, g.day, COALESCE(t.t, 0)::HUGEINT AS t
    FROM (SELECT store_id, CAST(unnest(generate_series(CAST(begin AS TIMESTAMP), CAST(${last} AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM s) g
    LEFT JOIN totals t ON t.store_id = g.store_id AND t.sales_date = g.day
),
p AS (
    SELECT store_id, day,
           SUM(t) OVER w - t AS s1, COUNT(*) OVER w - 1 AS m, SUM(t) OVER a AS s, COUNT(*) OVER a AS days, SUM(t * t) OVER a AS q
    FROM x WINDOW w AS (PARTITION BY store_id ORDER BY day), a AS (PARTITION BY store_id)
),
c AS (
    SELECT *, days - m AS n, s - s1 AS s2, CAST((s1 * (days - m) - (s - s1) * m) AS HUGEINT) AS gap
    FROM p WHERE m >= ${min_days} AND days - m >= ${min_days}
),
b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY store_id ORDER BY (gap * gap) // (m * n) DESC, ((gap * gap) % (m * n))::DOUBLE / (m * n) DESC, day) AS rn
        FROM c
    ) WHERE rn = 1
)
SELECT store_id, day AS drop_day, s1 / m AS mean_before, s2 / n AS mean_after
FROM b
WHERE s1 > 0 AND s2 / n <= s1 / m / 2
  AND s1 / m - s2 / n >= sqrt(greatest(q - s1 * s1 / m - s2 * s2 / n, 0) / days)
