-- Roster slugs differing from the directory slug of the same store id (DuckDB SQL).
WITH ${ctes},
p AS (
    SELECT store_id, url_id AS roster_url_id, COUNT(*) AS rows FROM prepared
    WHERE store_id IS NOT NULL AND url_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.store_id, p.roster_url_id, s.url_id AS store_url_id,
       CASE WHEN s.id IS NULL THEN 'missing_store'
            WHEN s.url_id IS NULL THEN 'store_slug_null'
            WHEN lower(trim(p.roster_url_id)) = lower(trim(s.url_id)) THEN 'case_or_space'
            ELSE 'renamed' END AS issue,
       p.rows
FROM p LEFT JOIN stores s ON s.id = p.store_id
WHERE s.id IS NULL OR s.url_id IS NULL OR s.url_id <> p.roster_url_id
