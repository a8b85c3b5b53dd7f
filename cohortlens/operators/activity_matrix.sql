-- Merchant x day matrix of paid transactions (DuckDB SQL).
WITH ${ctes}
SELECT url_id, day_1, day_2, day_3, day_4, day_5, day_6, day_7, day_8 FROM matrix
