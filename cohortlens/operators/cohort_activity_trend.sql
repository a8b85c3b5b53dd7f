-- Acquired, active and active share per run date and cohort (DuckDB SQL).
WITH ${ctes}, ${timeline_ctes},
s AS (SELECT r.url_id, r.store_id, r.cohort, t.as_of, t.status FROM selected r JOIN timeline t ON t.url_id = r.url_id WHERE r.cohort IS NOT NULL),
a AS (
    SELECT as_of, cohort, COUNT(DISTINCT url_id) AS acquired,
           CASE WHEN COUNT(*) FILTER (WHERE status = 'Active') > 0
                THEN COUNT(DISTINCT store_id) FILTER (WHERE status = 'Active') END AS active
    FROM s GROUP BY 1, 2
)
SELECT as_of, cohort, acquired, active, round_even(active / acquired * 100 * 100, 0) / 100 AS pct_active FROM a
