-- Low days, mean daily transactions and status per merchant (DuckDB SQL).
WITH ${ctes}
SELECT url_id, low_days, avg_trx, status FROM status
