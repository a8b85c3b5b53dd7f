-- Judgements of merchants that changed with the recap rows recorded after a point in time (DuckDB SQL).
SELECT a.url_id, a.as_of, b.low_days AS low_days_before, a.low_days AS low_days_after,
       b.avg_trx AS avg_trx_before, a.avg_trx AS avg_trx_after, b.status AS status_before, a.status AS status_after
FROM (${timeline}) a
JOIN (
    WITH daily_sales AS (SELECT * FROM main.daily_sales WHERE recap_at <= TIMESTAMPTZ '${known_at}')
    SELECT * FROM (${timeline})
) b ON b.url_id = a.url_id AND b.as_of = a.as_of
WHERE (a.low_days, a.avg_trx, a.status) IS DISTINCT FROM (b.low_days, b.avg_trx, b.status)
