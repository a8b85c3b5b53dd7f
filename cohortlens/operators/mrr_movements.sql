-- Monthly movements of recurring revenue on a dense store x month grid, in twelfths (DuckDB SQL).
WITH ${payments_ctes},
inv AS (
    SELECT store_id, date_trunc('month', paid_date) AS m0, amount,
           CASE WHEN plan_code LIKE '%-M' THEN 1 WHEN plan_code LIKE '%-Y' THEN 12 END AS len
    FROM dedup WHERE store_id IS NOT NULL AND paid_date IS NOT NULL AND (plan_code LIKE '%-M' OR plan_code LIKE '%-Y')
),
months AS (
    SELECT unnest(generate_series((SELECT min(m0) FROM inv), (SELECT max(m0) FROM inv), INTERVAL 1 MONTH)) AS m
),
grid AS (
    SELECT s.store_id, mo.m, SUM(i.amount * (12 // i.len)) AS u, COUNT(i.store_id) > 0 AS covered
    FROM (SELECT DISTINCT store_id FROM inv) s CROSS JOIN months mo
    LEFT JOIN inv i ON i.store_id = s.store_id AND i.m0 <= mo.m AND mo.m < i.m0 + to_months(i.len)
    GROUP BY 1, 2
),
w AS (
    SELECT *, COALESCE(lag(covered) OVER o, FALSE) AS was, lag(u) OVER o AS v,
           COALESCE(bool_or(covered) OVER (PARTITION BY store_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS ever
    FROM grid WINDOW o AS (PARTITION BY store_id ORDER BY m)
)
SELECT strftime(m, '%Y-%m') AS month,
       COALESCE(SUM(u) FILTER (WHERE covered AND NOT ever), 0) / 12.0 AS new_mrr,
       COALESCE(SUM(u) FILTER (WHERE covered AND ever AND NOT was), 0) / 12.0 AS returned_mrr,
       COALESCE(SUM(u - v) FILTER (WHERE covered AND was AND u > v), 0) / 12.0 AS expansion_mrr,
       COALESCE(SUM(v - u) FILTER (WHERE covered AND was AND u < v), 0) / 12.0 AS contraction_mrr,
       COALESCE(SUM(v) FILTER (WHERE NOT covered AND was), 0) / 12.0 AS churned_mrr,
       COALESCE(SUM(u) FILTER (WHERE covered), 0) / 12.0 AS closing_mrr
FROM w GROUP BY m
