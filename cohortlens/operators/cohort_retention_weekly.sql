-- Weekly retention of monthly cohorts' stores above the low threshold (DuckDB SQL).
WITH ${ctes}, ${recap_ctes},
mem AS (
    SELECT DISTINCT cohort, store_id FROM prepared
    WHERE regexp_full_match(cohort, '[0-9]{4}-[0-9]{2}')
      AND try_strptime(cohort, '%Y-%m') IS NOT NULL
),
c AS (SELECT cohort, CAST(strptime(cohort, '%Y-%m') AS DATE) AS start, COUNT(store_id) AS size FROM mem GROUP BY 1, 2),
wk AS (
    SELECT cohort, start, size, unnest(range(0, CAST(floor((${last} - start + 1) / 7) AS BIGINT))) AS w
    FROM c WHERE ${last} - start + 1 >= 7
),
busy AS (SELECT store_id, sales_date FROM totals WHERE t > 8 AND sales_date <= ${last}),
ret AS (
    SELECT m.cohort, CAST(floor((b.sales_date - c.start) / 7) AS BIGINT) AS w, COUNT(DISTINCT m.store_id) AS n
    FROM mem m JOIN c ON c.cohort = m.cohort JOIN busy b ON b.store_id = m.store_id
    WHERE b.sales_date >= c.start GROUP BY 1, 2
)
SELECT wk.cohort, CAST(wk.w AS INTEGER) AS week_index, wk.size AS cohort_size, COALESCE(ret.n, 0) AS retained,
       round_even(COALESCE(ret.n, 0) / NULLIF(wk.size, 0) * 100 * 100, 0) / 100 AS retention_pct
FROM wk LEFT JOIN ret ON ret.cohort = wk.cohort AND ret.w = wk.w
