-- Run dates on which a merchant turns Active after a Non active run, with the
-- run's length within the range (DuckDB SQL, islands by date arithmetic).
WITH ${ctes}, ${timeline_ctes},
numbered AS (
    SELECT url_id, as_of, status,
           as_of - CAST(row_number() OVER (PARTITION BY url_id, status ORDER BY as_of) AS INTEGER) AS island
    FROM timeline
),
islands AS (
    SELECT url_id, status, MIN(as_of) AS start, MAX(as_of) AS finish, COUNT(*) AS days
    FROM numbered GROUP BY url_id, status, island
)
SELECT a.url_id, a.start AS as_of, CAST(n.days AS INTEGER) AS inactive_days
FROM islands a JOIN islands n ON n.url_id = a.url_id AND n.finish = a.start - 1
WHERE a.status = 'Active' AND n.status = 'Non active'
