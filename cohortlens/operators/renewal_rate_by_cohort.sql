-- Share of each acquisition month's stores that paid again (DuckDB SQL).
WITH ${payments_ctes},
cnt AS (
    SELECT store_id, COUNT(DISTINCT invoice_id) AS n FROM dedup
    WHERE store_id IS NOT NULL AND paid_date IS NOT NULL GROUP BY store_id
),
m AS (
    SELECT strftime(f.paid_date, '%Y-%m') AS month, COUNT(*) AS stores, COUNT(*) FILTER (WHERE c.n > 1) AS renewed
    FROM first_pay f JOIN cnt c ON c.store_id = f.store_id GROUP BY 1
)
SELECT month, stores, renewed, round_even(renewed / stores * 100 * 100, 0) / 100 AS renewal_pct FROM m
