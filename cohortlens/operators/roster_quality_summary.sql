-- Per load period: missing values, bad dates and copied rows (DuckDB SQL).
WITH r AS (
    SELECT * FROM roster
    WHERE NOT (period IS NULL AND invoice_no IS NULL AND billing_no IS NULL AND store_id IS NULL
               AND data_channel IS NULL AND url_id IS NULL AND payment_date IS NULL AND note IS NULL
               AND expire_date IS NULL AND activated_date IS NULL AND product_count IS NULL
               AND onboard_date IS NULL)
), a AS (
    SELECT period, COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE store_id IS NULL) AS missing_store_id,
           COUNT(*) FILTER (WHERE url_id IS NULL) AS missing_slug,
           COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}')
                                              AND try_strptime(payment_date, '%Y-%m') IS NOT NULL, FALSE)) AS bad_payment_date,
           COUNT(*) FILTER (WHERE onboard_date IS NOT NULL
                              AND NOT COALESCE(regexp_full_match(onboard_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                               AND try_strptime(onboard_date, '%d/%m/%Y') IS NOT NULL, FALSE)) AS bad_onboard_date,
           COUNT(*) FILTER (WHERE product_count IS NULL) AS missing_product_count
    FROM r GROUP BY period
), d AS (SELECT period, COUNT(*) AS n FROM (SELECT DISTINCT * FROM r) GROUP BY period)
SELECT a.period, a.rows, a.missing_store_id, a.missing_slug, a.bad_payment_date, a.bad_onboard_date,
       a.missing_product_count, a.rows - d.n AS copied_rows
FROM a JOIN d ON a.period IS NOT DISTINCT FROM d.period
