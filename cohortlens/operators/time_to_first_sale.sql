-- Share of newly paying stores still waiting for a sale, per channel group and day since payment (DuckDB SQL).
WITH ${recap_ctes}, ${payments_ctes},
w AS (
    SELECT f.store_id, c.channel_group, f.paid_date,
           (SELECT MIN(t.sales_date) FROM totals t
            WHERE t.store_id = f.store_id AND t.t > 0 AND t.sales_date BETWEEN f.paid_date AND ${last}) AS start
    FROM first_pay f LEFT JOIN channels c ON c.channel_code = f.channel_code
    WHERE f.paid_date BETWEEN ${first} AND ${last}
),
o AS (SELECT channel_group, start, COALESCE(start, ${last}) - paid_date AS until FROM w),
g AS (SELECT channel_group, unnest(range(0, CAST(MAX(until) AS BIGINT) + 1)) AS day FROM o GROUP BY channel_group),
r AS (
    SELECT g.channel_group, g.day, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE o.until = g.day AND o.start IS NOT NULL) AS started
    FROM g JOIN o ON o.channel_group IS NOT DISTINCT FROM g.channel_group AND o.until >= g.day GROUP BY 1, 2
)
SELECT channel_group, day, at_risk, started,
       product(1 - started / at_risk) OVER (PARTITION BY channel_group ORDER BY day) AS waiting_share
FROM r
