-- Months from cohort month to assisted onboarding, per cohort (DuckDB SQL).
WITH ${ctes}
SELECT cohort,
       CAST((CAST(substr(onboard_month, 1, 4) AS INTEGER) * 12 + CAST(substr(onboard_month, 6, 2) AS INTEGER))
            - (CAST(substr(cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort, 6, 2) AS INTEGER)) AS INTEGER) AS lag_months,
       COUNT(DISTINCT url_id) AS merchants
FROM prepared
WHERE url_id IS NOT NULL AND onboard_month IS NOT NULL
  AND regexp_full_match(cohort, '[0-9]{4}-[0-9]{2}') AND try_strptime(cohort, '%Y-%m') IS NOT NULL
GROUP BY 1, 2
