-- Cumulative revenue per acquisition month and channel group on a full month grid (DuckDB SQL).
WITH ${payments_ctes},
acq AS (
    SELECT f.store_id, date_trunc('month', f.paid_date) AS m0, c.channel_group
    FROM first_pay f LEFT JOIN channels c ON c.channel_code = f.channel_code
),
g AS (SELECT m0, channel_group, COUNT(*) AS stores FROM acq GROUP BY 1, 2),
grid AS (
    SELECT g.*, unnest(range(0, datediff('month', CAST(m0 AS DATE), (SELECT max(paid_date) FROM payments)) + 1)) AS k FROM g
)
SELECT strftime(grid.m0, '%Y-%m') AS month, grid.channel_group, CAST(k AS INTEGER) AS month_index, stores,
       CAST(SUM(d.amount) AS BIGINT) AS revenue, SUM(d.amount) / stores AS revenue_per_store
FROM grid JOIN acq a ON a.m0 = grid.m0 AND a.channel_group IS NOT DISTINCT FROM grid.channel_group
JOIN dedup d ON d.store_id = a.store_id AND d.paid_date < grid.m0 + to_months(CAST(k + 1 AS INTEGER))
GROUP BY grid.m0, grid.channel_group, k, stores
