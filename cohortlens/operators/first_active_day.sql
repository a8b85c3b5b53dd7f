-- First Active run date and number of Active dates per merchant (DuckDB SQL).
WITH ${ctes}, ${timeline_ctes}
SELECT url_id, MIN(as_of) FILTER (WHERE status = 'Active') AS first_active,
       CAST(COUNT(*) FILTER (WHERE status = 'Active') AS INTEGER) AS active_days
FROM timeline GROUP BY url_id
