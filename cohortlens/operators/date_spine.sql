-- Every roster slug crossed with every window day (DuckDB SQL).
WITH ${ctes}
SELECT url_id, sales_date FROM spine
