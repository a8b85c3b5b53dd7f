-- One row per roster row with a slug, with activity and flags (DuckDB SQL).
WITH ${ctes}
SELECT * FROM summary
