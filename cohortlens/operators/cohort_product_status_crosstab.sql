-- Distinct merchants per cohort, sales status and product status (DuckDB SQL).
WITH ${ctes}
SELECT cohort, status, status_product, COUNT(DISTINCT url_id) AS merchants
FROM summary WHERE cohort IS NOT NULL GROUP BY 1, 2, 3
