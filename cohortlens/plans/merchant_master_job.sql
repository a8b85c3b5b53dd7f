-- One row per store with its listing, subscription and trading history (DuckDB SQL).
WITH ${recap_ctes}, ${payments_ctes},
l AS (SELECT store_id, COUNT(*) AS listings, max(period) AS last_period FROM (SELECT DISTINCT * FROM roster) GROUP BY 1),
p AS (SELECT store_id, COUNT(*) AS invoices, SUM(amount) AS revenue FROM dedup WHERE paid_date IS NOT NULL GROUP BY 1),
e AS (
    SELECT store_id, CAST(paid_date + to_months(CASE WHEN plan_code LIKE '%-M' THEN 1 ELSE 12 END) AS DATE) AS coverage_end
    FROM dedup WHERE paid_date IS NOT NULL AND (plan_code LIKE '%-M' OR plan_code LIKE '%-Y')
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY paid_date DESC, invoice_id DESC) = 1
),
t AS (
    SELECT store_id, COUNT(*) FILTER (WHERE t > 0) AS trading_days, min(sales_date) FILTER (WHERE t > 0) AS first_trade,
           max(sales_date) FILTER (WHERE t > 0) AS last_trade, SUM(t) AS paid_trx FROM totals GROUP BY 1
)
SELECT s.id AS store_id, s.url_id, s.store_name, s.is_test, COALESCE(l.listings, 0) AS listings, l.last_period,
       COALESCE(p.invoices, 0) AS invoices, CAST(COALESCE(p.revenue, 0) AS BIGINT) AS revenue, f.paid_date AS first_paid_date,
       c.channel_group, e.coverage_end, COALESCE(t.trading_days, 0) AS trading_days, t.first_trade, t.last_trade,
       CAST(COALESCE(t.paid_trx, 0) AS BIGINT) AS paid_trx
FROM stores s LEFT JOIN l ON l.store_id = s.id LEFT JOIN p ON p.store_id = s.id LEFT JOIN e ON e.store_id = s.id
LEFT JOIN t ON t.store_id = s.id LEFT JOIN first_pay f ON f.store_id = s.id LEFT JOIN channels c ON c.channel_code = f.channel_code
