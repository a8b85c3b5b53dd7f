-- Monthly recurring revenue spread over covered months (DuckDB SQL).  Amounts
-- are summed exactly per plan length and divided once.
WITH ${payments_ctes},
p AS (
    SELECT *, CASE WHEN plan_code LIKE '%-M' THEN 1 WHEN plan_code LIKE '%-Y' THEN 12 END AS len
    FROM dedup WHERE paid_date IS NOT NULL
),
e AS (
    SELECT store_id, amount, len,
           strftime(date_trunc('month', paid_date) + to_months(CAST(k AS INTEGER)), '%Y-%m') AS month
    FROM p, range(0, 12) r(k) WHERE len IS NOT NULL AND k < len
)
SELECT month,
       CAST(COALESCE(SUM(amount) FILTER (WHERE len = 1), 0) AS DOUBLE)
         + CAST(COALESCE(SUM(amount) FILTER (WHERE len = 12), 0) AS DOUBLE) / 12.0 AS mrr,
       COUNT(DISTINCT store_id) AS subscribers
FROM e GROUP BY month
