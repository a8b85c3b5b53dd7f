-- Ten merchants per cohort with the most paid window transactions (DuckDB SQL).
WITH ${ctes},
per_slug AS (
    SELECT DISTINCT cohort, url_id,
           day_1 + day_2 + day_3 + day_4 + day_5 + day_6 + day_7 + day_8 AS total_trx, status
    FROM summary WHERE cohort IS NOT NULL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY cohort ORDER BY total_trx DESC, url_id ASC) AS INTEGER) AS rank
    FROM per_slug
)
SELECT cohort, rank, url_id, total_trx, status FROM ranked WHERE rank <= 10
