-- Starting plans of new stores per month (DuckDB SQL).
WITH ${payments_ctes}
SELECT strftime(paid_date, '%Y-%m') AS month, plan_code, COUNT(*) AS stores FROM first_pay GROUP BY 1, 2
