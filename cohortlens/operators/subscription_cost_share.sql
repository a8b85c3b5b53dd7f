-- Share of turnover that a plan costs its subscribers, per month (DuckDB SQL).
WITH ${recap_ctes}, ${payments_ctes},
p AS (
    SELECT *, CASE WHEN plan_code LIKE '%-M' THEN 1 WHEN plan_code LIKE '%-Y' THEN 12 END AS len
    FROM dedup WHERE paid_date IS NOT NULL AND store_id IS NOT NULL
),
e AS (
    SELECT store_id, plan_code, strftime(date_trunc('month', paid_date) + to_months(CAST(k AS INTEGER)), '%Y-%m') AS month,
           SUM(amount * 12 // len) AS twelfths
    FROM p, range(0, 12) r(k) WHERE k < len GROUP BY 1, 2, 3
),
o AS (SELECT store_id, strftime(sales_date, '%Y-%m') AS month, SUM(COALESCE(sales_amount, 0)) AS turnover FROM cp GROUP BY 1, 2)
SELECT e.month, plan_code, COUNT(*) AS subscribers, COUNT(*) FILTER (WHERE COALESCE(turnover, 0) <= 0) AS idle,
       median(CAST(twelfths AS DOUBLE) / 12 / turnover * 100) FILTER (WHERE turnover > 0) AS median_share
FROM e LEFT JOIN o ON o.store_id = e.store_id AND o.month = e.month
WHERE e.month BETWEEN '${first_month}' AND '${last_month}' GROUP BY 1, 2
