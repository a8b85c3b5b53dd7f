-- The onboarding sheet as typed, and a row for each newly paying merchant that it lacks (DuckDB SQL).
SELECT period, invoice_no, billing_no, store_id, data_channel, url_id, payment_date, note, expire_date, activated_date, product_count, onboard_date
FROM roster
WHERE COALESCE(period, invoice_no, billing_no, CAST(store_id AS VARCHAR), data_channel, url_id, payment_date, note, expire_date,
               activated_date, CAST(product_count AS VARCHAR), onboard_date) IS NOT NULL
UNION ALL
SELECT f.period, f.invoice_no, f.billing_no, f.store_id, f.channel_code, s.url_id, f.payment_date, NULL,
       strftime(f.paid_date + to_months(CASE WHEN plan_code LIKE '%-M' THEN 1 WHEN plan_code LIKE '%-Y' THEN 12 END), '%d/%m/%Y'), NULL, NULL, NULL
FROM (${fresh}) f LEFT JOIN stores s ON s.id = f.store_id
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.store_id = f.store_id OR r.invoice_no = f.invoice_no)
