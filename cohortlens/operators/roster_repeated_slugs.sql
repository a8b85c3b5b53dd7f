-- Slugs on more than one roster row (DuckDB SQL).
WITH ${ctes}
SELECT url_id, COUNT(*) AS rows, list_sort(list_distinct(list(period))) AS periods,
       list_sort(list_distinct(list(store_id))) AS store_ids
FROM prepared WHERE url_id IS NOT NULL GROUP BY url_id HAVING COUNT(*) > 1
