-- Brute-force status of every roster slug for every run date in
-- [${first}, ${last}] (DuckDB SQL): each run date gets its own 8-day grid.
run_days AS (
    SELECT CAST(d AS DATE) AS as_of
    FROM generate_series(CAST(${first} AS TIMESTAMP), CAST(${last} AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
paid_range AS (
    SELECT s.url_id, d.sales_date, d.trx_count
    FROM daily_sales d LEFT JOIN stores s ON s.id = d.store_id
    WHERE d.is_paid = 1 AND d.sales_date BETWEEN ${range_start} AND ${last}
      AND d.store_id IN (SELECT store_id FROM selected WHERE store_id IS NOT NULL)
),
tl_grid AS (
    SELECT u.url_id, rd.as_of, CAST(rd.as_of - CAST(k AS INTEGER) AS DATE) AS sales_date
    FROM (SELECT DISTINCT url_id FROM selected WHERE url_id IS NOT NULL) u, run_days rd, range(0, 8) r(k)
),
tl_daily AS (
    SELECT g.url_id, g.as_of, COALESCE(p.trx_count, 0) AS trx
    FROM tl_grid g LEFT JOIN paid_range p ON p.url_id = g.url_id AND p.sales_date = g.sales_date
),
timeline AS (
    SELECT url_id, as_of,
           CAST(SUM(CASE WHEN trx <= 8 THEN 1 ELSE 0 END) AS BIGINT) AS low_days,
           round_even(AVG(trx) * 100, 0) / 100 AS avg_trx,
           CASE WHEN SUM(CASE WHEN trx <= 8 THEN 1 ELSE 0 END) >= 4 THEN 'Non active' ELSE 'Active' END AS status
    FROM tl_daily GROUP BY url_id, as_of
)
