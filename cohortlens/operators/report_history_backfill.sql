-- The cohort report of every run date in the range (DuckDB SQL).
WITH ${ctes}, ${timeline_ctes},
s AS (
    SELECT r.url_id, r.store_id, r.cohort, r.onboard_month, t.as_of, t.status,
           CASE WHEN r.product_count > 5 THEN 'Active' ELSE 'Non active' END AS status_product
    FROM selected r JOIN timeline t ON t.url_id = r.url_id WHERE r.cohort IS NOT NULL
),
agg AS (
    SELECT as_of, cohort,
           COUNT(DISTINCT url_id) AS acquired,
           CASE WHEN COUNT(*) FILTER (WHERE onboard_month IS NOT NULL) > 0
                THEN COUNT(DISTINCT url_id) FILTER (WHERE onboard_month IS NOT NULL) END AS support_onboard,
           CASE WHEN COUNT(*) FILTER (WHERE onboard_month = cohort) > 0
                THEN COUNT(DISTINCT url_id) FILTER (WHERE onboard_month = cohort) END AS regular_onboard,
           CASE WHEN COUNT(*) FILTER (WHERE onboard_month > cohort) > 0
                THEN COUNT(DISTINCT store_id) FILTER (WHERE onboard_month > cohort) END AS late_onboard,
           CASE WHEN COUNT(*) FILTER (WHERE status_product = 'Active' AND onboard_month IS NULL) > 0
                THEN COUNT(DISTINCT url_id) FILTER (WHERE status_product = 'Active' AND onboard_month IS NULL) END AS self_onboard,
           CASE WHEN COUNT(*) FILTER (WHERE status = 'Active') > 0
                THEN COUNT(DISTINCT store_id) FILTER (WHERE status = 'Active') END AS active,
           CASE WHEN COUNT(*) FILTER (WHERE status = 'Non active') > 0
                THEN COUNT(DISTINCT store_id) FILTER (WHERE status = 'Non active') END AS non_active,
           CASE WHEN COUNT(*) FILTER (WHERE status_product = 'Active') > 0
                THEN COUNT(DISTINCT url_id) FILTER (WHERE status_product = 'Active') END AS active_by_product,
           CASE WHEN COUNT(*) FILTER (WHERE status_product = 'Non active') > 0
                THEN COUNT(DISTINCT url_id) FILTER (WHERE status_product = 'Non active') END AS non_active_by_product,
           CASE WHEN COUNT(*) FILTER (WHERE store_id IS NULL) > 0
                THEN COUNT(DISTINCT store_id) FILTER (WHERE store_id IS NULL) END AS not_found
    FROM s GROUP BY as_of, cohort
)
SELECT as_of AS collection_date, cohort, acquired, support_onboard + self_onboard AS total_onboard,
       support_onboard, regular_onboard, late_onboard, self_onboard,
       acquired - (support_onboard + self_onboard) AS not_onboarded,
       active, non_active, active_by_product, non_active_by_product, not_found,
       round_even(support_onboard / acquired * 100 * 100, 0) / 100 AS pct_onboard,
       round_even(active / acquired * 100 * 100, 0) / 100 AS pct_active
FROM agg
