-- Active share of assisted merchants against others, raw and within channel and plan (DuckDB SQL).
WITH ${ctes}, ${payments_ctes},
m AS (
    SELECT r.url_id, min(r.cohort) AS cohort, min(upper(trim(r.data_channel))) AS channel, min(p.plan_code) AS plan,
           COALESCE(bool_or(r.onboard_month <= strftime(${as_of}, '%Y-%m')), FALSE) AS assisted
    FROM prepared r LEFT JOIN dedup p ON p.invoice_no = r.invoice_no
    WHERE r.url_id IS NOT NULL GROUP BY 1
),
s AS (
    SELECT m.*, CASE WHEN st.status = 'Active' THEN 100.0 ELSE 0.0 END AS a
    FROM m JOIN status st ON st.url_id = m.url_id WHERE cohort <= strftime(${as_of}, '%Y-%m')
),
g AS (
    SELECT cohort, channel, plan, COUNT(*) FILTER (WHERE assisted) AS n,
           AVG(a) FILTER (WHERE assisted) - AVG(a) FILTER (WHERE NOT assisted) AS gap
    FROM s GROUP BY 1, 2, 3
),
e AS (
    SELECT cohort, COALESCE(SUM(n) FILTER (WHERE gap IS NOT NULL), 0) AS compared,
           SUM(gap * n) / NULLIF(SUM(n) FILTER (WHERE gap IS NOT NULL), 0) AS effect
    FROM g GROUP BY 1
)
SELECT s.cohort, COUNT(*) AS merchants, COUNT(*) FILTER (WHERE assisted) AS assisted, CAST(any_value(e.compared) AS BIGINT) AS compared,
       AVG(a) FILTER (WHERE assisted) - AVG(a) FILTER (WHERE NOT assisted) AS raw_gap, any_value(e.effect) AS effect
FROM s JOIN e ON e.cohort = s.cohort GROUP BY 1
