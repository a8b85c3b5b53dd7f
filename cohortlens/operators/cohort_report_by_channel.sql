-- Onboarding and activity rates per cohort and normalised channel code (DuckDB SQL).
WITH ${ctes},
g AS (
    SELECT cohort, upper(trim(data_channel)) AS channel,
           COUNT(DISTINCT url_id) AS acquired,
           CASE WHEN COUNT(*) FILTER (WHERE onboard_month IS NOT NULL) > 0
                THEN COUNT(DISTINCT url_id) FILTER (WHERE onboard_month IS NOT NULL) END AS support_onboard,
           CASE WHEN COUNT(*) FILTER (WHERE status = 'Active') > 0
                THEN COUNT(DISTINCT store_id) FILTER (WHERE status = 'Active') END AS active
    FROM summary WHERE cohort IS NOT NULL GROUP BY 1, 2
)
SELECT g.cohort, g.channel, c.channel_group, g.acquired, g.support_onboard, g.active,
       round_even(g.support_onboard / g.acquired * 100 * 100, 0) / 100 AS pct_onboard,
       round_even(g.active / g.acquired * 100 * 100, 0) / 100 AS pct_active
FROM g LEFT JOIN channels c ON c.channel_code = g.channel
