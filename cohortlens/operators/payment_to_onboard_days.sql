-- Days from invoice payment to assisted onboarding per cohort label (DuckDB SQL).
WITH ${payments_ctes},
r AS (
    SELECT payment_date, invoice_no, CAST(try_strptime(onboard_date, '%d/%m/%Y') AS DATE) AS onboarded
    FROM roster
    WHERE payment_date IS NOT NULL AND regexp_full_match(onboard_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND try_strptime(onboard_date, '%d/%m/%Y') IS NOT NULL
),
pay AS (SELECT DISTINCT invoice_id, invoice_no, paid_date FROM dedup WHERE invoice_no IS NOT NULL AND paid_date IS NOT NULL),
d AS (SELECT r.payment_date AS cohort, r.onboarded - p.paid_date AS days FROM r JOIN pay p ON p.invoice_no = r.invoice_no)
SELECT cohort, COUNT(*) AS rows, AVG(days) AS avg_days, CAST(MIN(days) AS INTEGER) AS min_days,
       CAST(MAX(days) AS INTEGER) AS max_days
FROM d GROUP BY cohort
