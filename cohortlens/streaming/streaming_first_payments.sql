-- Final first payment of every store (DuckDB SQL).
WITH ${payments_ctes}
SELECT store_id, invoice_id, invoice_no, paid_date, plan_code, channel_code FROM first_pay
