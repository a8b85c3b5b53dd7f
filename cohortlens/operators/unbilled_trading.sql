-- Trading days with a subscription in force, after one lapsed, and before any payment (DuckDB SQL).
WITH ${recap_ctes}, ${payments_ctes},
inv AS (
    SELECT store_id, paid_date,
           CAST(paid_date + to_months(CASE WHEN plan_code LIKE '%-M' THEN 1 WHEN plan_code LIKE '%-Y' THEN 12 END) AS DATE) AS ends
    FROM dedup WHERE store_id IS NOT NULL AND paid_date IS NOT NULL
),
days AS (
    SELECT t.store_id, t.sales_date, t.t,
           EXISTS (SELECT 1 FROM inv i WHERE i.store_id = t.store_id AND i.paid_date <= t.sales_date AND t.sales_date < i.ends) AS covered,
           EXISTS (SELECT 1 FROM inv i WHERE i.store_id = t.store_id AND i.paid_date <= t.sales_date) AS paid_before
    FROM totals t WHERE t.t > 0
)
SELECT store_id, COUNT(*) FILTER (WHERE covered) AS covered_days,
       COUNT(*) FILTER (WHERE NOT covered AND paid_before) AS lapsed_days,
       COUNT(*) FILTER (WHERE NOT covered AND NOT paid_before) AS unpaid_days,
       MIN(sales_date) FILTER (WHERE NOT covered AND paid_before) AS first_lapsed_day,
       CAST(COALESCE(SUM(t) FILTER (WHERE NOT covered AND paid_before), 0) AS BIGINT) AS lapsed_trx
FROM days GROUP BY store_id
