-- Stores that need a call, with all reasons (DuckDB SQL).
WITH ${recap_ctes}, ${payments_ctes},
fresh AS (${fresh}),
inv AS (
    SELECT store_id, paid_date,
           CAST(paid_date + to_months(CASE WHEN plan_code LIKE '%-M' THEN 1 WHEN plan_code LIKE '%-Y' THEN 12 END) AS DATE) AS ends
    FROM dedup WHERE store_id IS NOT NULL AND paid_date IS NOT NULL
),
r AS (
    SELECT store_id, 1 AS k, 'not_listed' AS reason FROM fresh f WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.store_id = f.store_id)
    UNION SELECT store_id, 2, 'not_started' FROM fresh f WHERE paid_date <= ${as_of} - 7 AND NOT EXISTS (
        SELECT 1 FROM totals t WHERE t.store_id = f.store_id AND t.t > 0 AND t.sales_date BETWEEN f.paid_date AND ${as_of})
    UNION SELECT unnest(store_ids), 3, 'inactive' FROM (${inactive})
    UNION SELECT store_id, 4, 'expiring' FROM (${expiring})
    UNION SELECT store_id, 5, 'unbilled' FROM totals t WHERE t.t > 0 AND t.sales_date BETWEEN ${as_of} - 7 AND ${as_of}
        AND EXISTS (SELECT 1 FROM inv i WHERE i.store_id = t.store_id AND i.paid_date <= t.sales_date)
        AND NOT EXISTS (SELECT 1 FROM inv i WHERE i.store_id = t.store_id AND i.paid_date <= t.sales_date AND t.sales_date < i.ends)
)
SELECT r.store_id, s.url_id, list(reason ORDER BY k) AS reasons
FROM r LEFT JOIN stores s ON s.id = r.store_id WHERE NOT COALESCE(s.is_test, FALSE) GROUP BY 1, 2
