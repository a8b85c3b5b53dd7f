-- Support-onboarded merchants still Non active (DuckDB SQL).
WITH ${ctes}
SELECT url_id, any_value(low_days) AS low_days, any_value(avg_trx) AS avg_trx,
       COALESCE(list_sort(list_distinct(list(cohort) FILTER (WHERE cohort IS NOT NULL))), []::VARCHAR[]) AS cohorts,
       COALESCE(list_sort(list_distinct(list(store_id) FILTER (WHERE store_id IS NOT NULL))), []::BIGINT[]) AS store_ids
FROM summary WHERE status = 'Non active' AND onboard_month IS NOT NULL GROUP BY url_id
