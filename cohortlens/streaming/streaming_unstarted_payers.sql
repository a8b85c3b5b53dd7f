-- Newly paying stores without a paid sale within a week (DuckDB SQL).
WITH ${recap_ctes}, ${payments_ctes}
SELECT f.store_id, f.paid_date, f.paid_date + 7 AS deadline, f.invoice_no, f.channel_code
FROM first_pay f
WHERE f.paid_date >= ${first} AND f.paid_date + 7 <= ${last}
  AND NOT EXISTS (SELECT 1 FROM totals t WHERE t.store_id = f.store_id AND t.t > 0
                  AND t.sales_date BETWEEN f.paid_date AND f.paid_date + 7)
