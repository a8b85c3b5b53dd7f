-- Final status of roster merchants for the latest sales day of the recap (DuckDB SQL).
WITH ${ctes}
SELECT url_id, low_days, avg_trx, status FROM status
