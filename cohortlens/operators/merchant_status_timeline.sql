-- Status of every roster merchant for every run date of the range (DuckDB SQL).
WITH ${ctes}, ${timeline_ctes}
SELECT url_id, as_of, low_days, avg_trx, status FROM timeline
