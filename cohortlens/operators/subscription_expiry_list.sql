-- Stores whose latest subscription ends within 30 days after the run date (DuckDB SQL).
WITH ${payments_ctes},
d AS (
    SELECT * FROM dedup WHERE store_id IS NOT NULL AND paid_date IS NOT NULL
      AND (plan_code LIKE '%-M' OR plan_code LIKE '%-Y')
),
l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY paid_date DESC, invoice_id DESC) AS rn FROM d
    ) WHERE rn = 1
),
e AS (
    SELECT store_id, invoice_id, plan_code,
           CAST(paid_date + to_months(CASE WHEN plan_code LIKE '%-M' THEN 1 ELSE 12 END) AS DATE) AS coverage_end
    FROM l
)
SELECT * FROM e WHERE coverage_end > ${as_of} AND coverage_end <= ${as_of} + 30
