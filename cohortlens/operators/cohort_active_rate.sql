-- Acquired, active and active share per cohort (DuckDB SQL).
WITH ${ctes}
SELECT cohort, COUNT(DISTINCT url_id) AS acquired,
       CASE WHEN COUNT(*) FILTER (WHERE status = 'Active') > 0
            THEN COUNT(DISTINCT store_id) FILTER (WHERE status = 'Active') END AS active,
       round_even(active / acquired * 100 * 100, 0) / 100 AS pct_active
FROM summary WHERE cohort IS NOT NULL GROUP BY cohort
