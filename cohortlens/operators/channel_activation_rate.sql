-- Per load period and channel: listed stores and those whose summed-day status
-- was Active on some run date of their first four weeks (DuckDB SQL, brute
-- force over every run date and its 8 days).
WITH ${ctes}, ${recap_ctes},
lst AS (
    SELECT DISTINCT store_id, period, upper(trim(data_channel)) AS channel,
           CAST(strptime(period, '%Y-%m') AS DATE) AS ps
    FROM prepared WHERE store_id IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-[0-9]{2}')
),
starts AS (SELECT DISTINCT store_id, ps FROM lst),
runs AS (SELECT s.store_id, s.ps, CAST(s.ps + CAST(k AS INTEGER) AS DATE) AS d FROM starts s, range(0, 28) r(k)),
days AS (SELECT r.store_id, r.ps, r.d, CAST(r.d - CAST(j AS INTEGER) AS DATE) AS day FROM runs r, range(0, 8) q(j)),
lows AS (
    SELECT x.store_id, x.ps, x.d, SUM(CASE WHEN COALESCE(t.t, 0) <= 8 THEN 1 ELSE 0 END) AS low
    FROM days x LEFT JOIN totals t ON t.store_id = x.store_id AND t.sales_date = x.day
    GROUP BY 1, 2, 3
),
outcome AS (SELECT store_id, ps, MAX(CASE WHEN low < 4 THEN 1 ELSE 0 END) AS activated FROM lows GROUP BY 1, 2),
lastday AS (SELECT MAX(sales_date) AS m FROM cp),
g AS (
    SELECT l.period, l.channel, COUNT(*) AS listed, COUNT(*) FILTER (WHERE o.activated = 1) AS activated
    FROM lst l JOIN outcome o ON o.store_id = l.store_id AND o.ps = l.ps, lastday
    WHERE CAST(l.ps + 27 AS DATE) <= lastday.m
    GROUP BY 1, 2
)
SELECT period, channel, listed, activated, round_even(activated / listed * 100 * 100, 0) / 100 AS activation_pct FROM g
