-- Run dates on which a merchant's status flips (DuckDB SQL).
WITH ${ctes}, ${timeline_ctes},
l AS (SELECT url_id, as_of, lag(status) OVER (PARTITION BY url_id ORDER BY as_of) AS from_status, status AS to_status FROM timeline)
SELECT url_id, as_of, from_status, to_status FROM l WHERE from_status IS NOT NULL AND from_status <> to_status
