-- The onboarding sheet with repaired ids, slugs, channels and cohorts (DuckDB SQL).
WITH r AS (
    SELECT * FROM roster WHERE COALESCE(period, invoice_no, billing_no, data_channel, url_id, payment_date, note, expire_date,
                                        activated_date, onboard_date, CAST(store_id AS VARCHAR), CAST(product_count AS VARCHAR)) IS NOT NULL
),
x AS (
    SELECT r.*,
           COALESCE(r.store_id,
                    (SELECT CASE WHEN COUNT(DISTINCT p.store_id) = 1 THEN max(p.store_id) END FROM payments p WHERE p.invoice_no = r.invoice_no),
                    (SELECT CASE WHEN COUNT(DISTINCT s.id) = 1 THEN max(s.id) END FROM stores s
                     WHERE lower(trim(s.url_id, ' ')) = lower(trim(r.url_id, ' ')))) AS new_id,
           (SELECT max(channel_code) FROM channels c WHERE c.channel_code = upper(trim(r.data_channel, ' '))) AS new_channel,
           COALESCE(${monthly_cohort},
                    (SELECT strftime(min(p.paid_date), '%Y-%m') FROM payments p WHERE p.invoice_no = r.invoice_no)) AS new_month
    FROM r
),
y AS (
    SELECT x.*, COALESCE(s.url_id, x.url_id) AS new_slug FROM x LEFT JOIN stores s ON s.id = x.new_id
)
SELECT period, invoice_no, billing_no, new_id AS store_id, COALESCE(new_channel, data_channel) AS data_channel, new_slug AS url_id,
       COALESCE(new_month, payment_date) AS payment_date, note, expire_date, activated_date, product_count, onboard_date,
       list_filter([CASE WHEN new_id IS DISTINCT FROM store_id THEN 'store_id' END,
                    CASE WHEN new_slug IS DISTINCT FROM url_id THEN 'url_id' END,
                    CASE WHEN COALESCE(new_channel, data_channel) IS DISTINCT FROM data_channel THEN 'data_channel' END,
                    CASE WHEN COALESCE(new_month, payment_date) IS DISTINCT FROM payment_date THEN 'payment_date' END],
                   lambda e: e IS NOT NULL) AS repairs
FROM y
