-- Training rows see their category's earlier training rows only; all other rows see them all.
WITH clean AS ({{clean_harvest}}),
marked AS (SELECT *, campana BETWEEN 14 AND 21 AND produccion IS NOT NULL AS fit FROM clean),
p AS (SELECT avg(produccion) AS prior FROM marked WHERE fit),
o AS (SELECT *, CASE WHEN fit THEN row_number() OVER (PARTITION BY fit ORDER BY campana, id_finca, variedad, modo, tipo, color,
        id_zona, id_estacion, altitud NULLS FIRST, superficie NULLS FIRST, produccion) ELSE 1000000000000 END AS place,
      CASE WHEN fit THEN produccion END AS y FROM marked)
SELECT campana, id_finca, id_zona, id_estacion, altitud, variedad, modo, tipo, color, superficie, produccion,
  (coalesce(sum(y) OVER (PARTITION BY id_finca ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
    / (count(y) OVER (PARTITION BY id_finca ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS id_finca_cb,
  (coalesce(sum(y) OVER (PARTITION BY id_zona ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
    / (count(y) OVER (PARTITION BY id_zona ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS id_zona_cb,
  (coalesce(sum(y) OVER (PARTITION BY id_estacion ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
    / (count(y) OVER (PARTITION BY id_estacion ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS id_estacion_cb,
  (coalesce(sum(y) OVER (PARTITION BY variedad ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
    / (count(y) OVER (PARTITION BY variedad ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS variedad_cb,
  (coalesce(sum(y) OVER (PARTITION BY modo ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
    / (count(y) OVER (PARTITION BY modo ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS modo_cb,
  (coalesce(sum(y) OVER (PARTITION BY tipo ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
    / (count(y) OVER (PARTITION BY tipo ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS tipo_cb,
  (coalesce(sum(y) OVER (PARTITION BY color ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
    / (count(y) OVER (PARTITION BY color ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS color_cb
FROM o CROSS JOIN p
