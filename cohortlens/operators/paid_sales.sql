-- Paid window rows of roster stores, labelled with the directory slug (DuckDB SQL).
WITH ${ctes}
SELECT url_id, sales_date, trx_count FROM paid
