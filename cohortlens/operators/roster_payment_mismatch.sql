-- Roster invoices unknown to payments or disagreeing on store or month, one
-- row per roster row and issue (DuckDB SQL).
WITH ${ctes}, ${payments_ctes},
pay AS (SELECT DISTINCT invoice_id, invoice_no, store_id, paid_date FROM dedup WHERE invoice_no IS NOT NULL),
r AS (SELECT invoice_no, url_id, store_id, payment_date FROM prepared WHERE invoice_no IS NOT NULL),
flags AS (
    SELECT r.*,
           EXISTS (SELECT 1 FROM pay p WHERE p.invoice_no = r.invoice_no) AS matched,
           EXISTS (SELECT 1 FROM pay p WHERE p.invoice_no = r.invoice_no AND r.store_id IS NOT NULL
                   AND p.store_id IS NOT NULL AND p.store_id <> r.store_id) AS store_differs,
           EXISTS (SELECT 1 FROM pay p WHERE p.invoice_no = r.invoice_no
                   AND (r.payment_date IS NULL OR p.paid_date IS NULL
                        OR r.payment_date <> strftime(p.paid_date, '%Y-%m'))) AS month_differs
    FROM r
)
SELECT invoice_no, url_id, store_id, 'invoice_missing' AS issue FROM flags WHERE NOT matched
UNION ALL
SELECT invoice_no, url_id, store_id, 'store_differs' FROM flags WHERE store_differs
UNION ALL
SELECT invoice_no, url_id, store_id, 'month_differs' FROM flags WHERE month_differs
