-- Per cohort, the change of every report metric from the previous snapshot of
-- the report history to the latest one (DuckDB SQL).
WITH h AS (${history}),
d AS (
    SELECT (SELECT max(collection_date) FROM h) AS latest,
           (SELECT max(collection_date) FROM h
            WHERE collection_date < (SELECT max(collection_date) FROM h)) AS previous
),
n AS (SELECT h.* FROM h JOIN d ON h.collection_date = d.latest),
b AS (SELECT h.* FROM h JOIN d ON h.collection_date = d.previous)
SELECT coalesce(n.cohort, b.cohort) AS cohort,
       (SELECT latest FROM d) AS date_latest,
       (SELECT previous FROM d) AS date_previous,
       CASE WHEN n.cohort IS NULL THEN 'only_previous'
            WHEN b.cohort IS NULL THEN 'only_latest' ELSE 'both' END AS presence,
       n.acquired - b.acquired AS acquired_change,
       n.total_onboard - b.total_onboard AS total_onboard_change,
       n.support_onboard - b.support_onboard AS support_onboard_change,
       n.regular_onboard - b.regular_onboard AS regular_onboard_change,
       n.late_onboard - b.late_onboard AS late_onboard_change,
       n.self_onboard - b.self_onboard AS self_onboard_change,
       n.not_onboarded - b.not_onboarded AS not_onboarded_change,
       n.active - b.active AS active_change,
       n.non_active - b.non_active AS non_active_change,
       n.active_by_product - b.active_by_product AS active_by_product_change,
       n.non_active_by_product - b.non_active_by_product AS non_active_by_product_change,
       n.not_found - b.not_found AS not_found_change,
       round_even((n.pct_onboard - b.pct_onboard) * 100, 0) / 100 AS pct_onboard_change,
       round_even((n.pct_active - b.pct_active) * 100, 0) / 100 AS pct_active_change
FROM n FULL OUTER JOIN b ON n.cohort = b.cohort
