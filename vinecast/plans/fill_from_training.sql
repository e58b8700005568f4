-- Altitude filled by station means learnt without season 21.
WITH p AS ({{parsed_harvest}}),
m AS (SELECT id_estacion, avg(altitud) AS m FROM p WHERE campana <> 21 GROUP BY id_estacion)
SELECT p.* REPLACE (coalesce(p.altitud, m.m) AS altitud) FROM p LEFT JOIN m USING (id_estacion)
