-- Merchant groups as connected components of billing and slug links (DuckDB SQL).
WITH RECURSIVE ${ctes},
known AS (SELECT id FROM stores),
bill AS (
    SELECT DISTINCT billing_no, store_id FROM payments
    WHERE billing_no IS NOT NULL AND store_id IN (SELECT id FROM known)
),
edges AS (
    SELECT a.store_id AS src, b.store_id AS dst FROM bill a JOIN bill b ON a.billing_no = b.billing_no
    UNION
    SELECT r.store_id, s.id FROM selected r JOIN stores s ON s.url_id = r.url_id
    WHERE r.store_id IS NOT NULL AND r.url_id IS NOT NULL AND r.store_id IN (SELECT id FROM known)
),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges UNION SELECT src, src FROM edges),
reach(src, dst) AS (
    SELECT src, dst FROM und
    UNION
    SELECT r.src, u.dst FROM reach r JOIN und u ON u.src = r.dst
),
comp AS (SELECT src AS store_id, MIN(dst) AS group_id FROM reach GROUP BY src),
sizes AS (SELECT group_id, COUNT(*) AS group_size FROM comp GROUP BY group_id)
SELECT c.store_id, c.group_id, s.group_size FROM comp c JOIN sizes s ON s.group_id = c.group_id WHERE s.group_size >= 2
