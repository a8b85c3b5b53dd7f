-- Store-days more than 3 standard deviations from the trailing 28 days (DuckDB SQL).
WITH ${recap_ctes},
f AS (SELECT store_id, MIN(sales_date) AS first_day FROM totals GROUP BY store_id),
lastday AS (SELECT MAX(sales_date) AS m FROM daily_sales),
g AS (
    SELECT store_id, first_day,
           CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(m AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM f, lastday
),
x AS (
    SELECT g.store_id, g.first_day, g.day, COALESCE(t.t, 0) AS t
    FROM g LEFT JOIN totals t ON t.store_id = g.store_id AND t.sales_date = g.day
),
w AS (
    SELECT *, CAST(SUM(t) OVER win AS BIGINT) AS s1, CAST(SUM(t * t) OVER win AS BIGINT) AS s2
    FROM x WINDOW win AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
st AS (
    -- population variance from exact integer sums: (28 * sum(t^2) - sum(t)^2) / 28^2
    SELECT *, s1 / 28.0 AS m, sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE)) / 28.0 AS sd, 28 * s2 - s1 * s1 AS scaled_var
    FROM w
)
SELECT store_id, day AS sales_date, CAST(t AS BIGINT) AS trx_total, m AS trailing_mean, sd AS trailing_sd
FROM st WHERE day - first_day >= 28 AND scaled_var > 0 AND abs(t - m) > 3 * sd
