-- Per season: rows, harvest total in millions, mean harvest, mean known area.
SELECT campana, count(*) AS rows, coalesce(sum(produccion), 0) / 1e6 AS total_produccion_millions,
  avg(produccion) AS mean_produccion, avg(superficie) FILTER (WHERE superficie > 0) AS mean_superficie
FROM harvest GROUP BY campana
