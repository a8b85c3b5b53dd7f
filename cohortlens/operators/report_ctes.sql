-- Shared CTEs of the cohort report, in DuckDB SQL: prepared roster, paid
-- window sales, merchant x day grid, daily series, per-merchant status and the
-- merchant summary.  ${cohort_expr} is the cohort label, ${daily_source} the
-- daily series the status is computed from (per row or per summed day).
prepared AS (
    SELECT period, invoice_no, billing_no, store_id, data_channel, url_id, payment_date, note,
           expire_date, activated_date, product_count,
           CASE WHEN regexp_full_match(onboard_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN strftime(try_strptime(onboard_date, '%d/%m/%Y'), '%Y-%m') END AS onboard_month,
           ${cohort_expr} AS cohort
    FROM roster
    WHERE NOT (period IS NULL AND invoice_no IS NULL AND billing_no IS NULL AND store_id IS NULL
               AND data_channel IS NULL AND url_id IS NULL AND payment_date IS NULL AND note IS NULL
               AND expire_date IS NULL AND activated_date IS NULL AND product_count IS NULL
               AND onboard_date IS NULL)
),
selected AS (
    SELECT * FROM prepared ${selection}
),
paid AS (
    SELECT s.url_id, d.sales_date, d.trx_count
    FROM daily_sales d LEFT JOIN stores s ON s.id = d.store_id
    WHERE d.is_paid = 1
      AND d.sales_date BETWEEN ${start} AND ${as_of}
      AND d.store_id IN (SELECT store_id FROM selected WHERE store_id IS NOT NULL)
),
spine AS (
    SELECT u.url_id, CAST(g.d AS DATE) AS sales_date
    FROM (SELECT DISTINCT url_id FROM selected WHERE url_id IS NOT NULL) u,
         generate_series(CAST(${start} AS TIMESTAMP), CAST(${as_of} AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
daily AS (
    SELECT sp.url_id, sp.sales_date, COALESCE(p.trx_count, 0) AS trx_count,
           CASE WHEN COALESCE(p.trx_count, 0) <= 8 THEN 1 ELSE 0 END AS flag_low_sales
    FROM spine sp LEFT JOIN paid p ON p.url_id = sp.url_id AND p.sales_date = sp.sales_date
),
daily_summed AS (
    SELECT url_id, sales_date, SUM(trx_count) AS trx_count,
           CASE WHEN SUM(trx_count) <= 8 THEN 1 ELSE 0 END AS flag_low_sales
    FROM daily GROUP BY url_id, sales_date
),
status AS (
    SELECT url_id,
           CAST(SUM(flag_low_sales) AS BIGINT) AS low_days,
           round_even(AVG(trx_count) * 100, 0) / 100 AS avg_trx,
           CASE WHEN SUM(flag_low_sales) >= 4 THEN 'Non active' ELSE 'Active' END AS status
    FROM ${daily_source} GROUP BY url_id
),
matrix AS (
    SELECT url_id,
           CAST(SUM(CASE WHEN sales_date = ${start} THEN trx_count ELSE 0 END) AS BIGINT) AS day_1,
           CAST(SUM(CASE WHEN sales_date = ${start} + 1 THEN trx_count ELSE 0 END) AS BIGINT) AS day_2,
           CAST(SUM(CASE WHEN sales_date = ${start} + 2 THEN trx_count ELSE 0 END) AS BIGINT) AS day_3,
           CAST(SUM(CASE WHEN sales_date = ${start} + 3 THEN trx_count ELSE 0 END) AS BIGINT) AS day_4,
           CAST(SUM(CASE WHEN sales_date = ${start} + 4 THEN trx_count ELSE 0 END) AS BIGINT) AS day_5,
           CAST(SUM(CASE WHEN sales_date = ${start} + 5 THEN trx_count ELSE 0 END) AS BIGINT) AS day_6,
           CAST(SUM(CASE WHEN sales_date = ${start} + 6 THEN trx_count ELSE 0 END) AS BIGINT) AS day_7,
           CAST(SUM(CASE WHEN sales_date = ${start} + 7 THEN trx_count ELSE 0 END) AS BIGINT) AS day_8
    FROM daily GROUP BY url_id
),
summary AS (
    SELECT m.url_id, m.day_1, m.day_2, m.day_3, m.day_4, m.day_5, m.day_6, m.day_7, m.day_8,
           st.low_days, st.avg_trx, st.status,
           r.period, r.invoice_no, r.billing_no, r.store_id, r.data_channel, r.payment_date, r.note,
           r.expire_date, r.activated_date, r.product_count, r.onboard_month, r.cohort,
           CASE WHEN r.product_count > 5 THEN 'Active' ELSE 'Non active' END AS status_product,
           CASE WHEN r.store_id IS NULL THEN 'no' ELSE 'yes' END AS store_id_exists
    FROM matrix m JOIN status st ON st.url_id = m.url_id JOIN selected r ON r.url_id = m.url_id
)
