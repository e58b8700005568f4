-- Zone random intercept: deviation of the zone mean from the overall mean, shrunk by
-- the between-zone variance share.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
pm AS (SELECT avg(produccion) AS p FROM fit WHERE id_zona IS NOT NULL),
c AS (SELECT id_zona AS k, count(*) AS nc, avg(produccion) AS mc FROM fit WHERE id_zona IS NOT NULL GROUP BY 1),
w AS (SELECT sum((f.produccion - c.mc) ^ 2) AS ssw FROM fit f JOIN c ON c.k = f.id_zona),
comp AS (SELECT sum(nc) AS n, count(*) AS cc, sum((mc - p) ^ 2) AS ssb, avg(1.0 / nc) AS inv FROM c CROSS JOIN pm),
v AS (SELECT CASE WHEN n - cc > 0 THEN ssw / (n - cc) END AS s2, ssb, cc, inv FROM comp CROSS JOIN w),
t AS (SELECT s2, CASE WHEN s2 IS NULL OR cc < 2 THEN 0 ELSE greatest(0, ssb / (cc - 1) - s2 * inv) END AS t2 FROM v)
SELECT clean.*, coalesce(CASE WHEN t.t2 = 0 OR t.s2 IS NULL THEN 0
                              ELSE c.nc * t.t2 / (c.nc * t.t2 + t.s2) * (c.mc - pm.p) END, 0) AS id_zona_re
FROM clean LEFT JOIN c ON c.k = clean.id_zona CROSS JOIN t CROSS JOIN pm
