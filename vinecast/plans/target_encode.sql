-- Zone mean harvest shrunk toward the prior by a logistic weight of the zone's row count.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
p AS (SELECT avg(produccion) AS prior FROM fit),
s AS (SELECT id_zona AS k, count(*) AS n, avg(produccion) AS m FROM fit GROUP BY 1)
SELECT clean.*, coalesce(CASE WHEN s.n = 1 THEN p.prior
    ELSE (1 / (1 + exp(-(s.n - 20) / 10))) * s.m + (1 - 1 / (1 + exp(-(s.n - 20) / 10))) * p.prior END,
  p.prior) AS id_zona_te
FROM clean LEFT JOIN s ON s.k = clean.id_zona CROSS JOIN p
