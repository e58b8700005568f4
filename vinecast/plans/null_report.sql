-- Nulls per harvest column and season.
SELECT 'id_finca' AS column_name, campana, count(*) AS rows, count(*) - count(id_finca) AS nulls, 100.0 * (count(*) - count(id_finca)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'id_zona' AS column_name, campana, count(*) AS rows, count(*) - count(id_zona) AS nulls, 100.0 * (count(*) - count(id_zona)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'id_estacion' AS column_name, campana, count(*) AS rows, count(*) - count(id_estacion) AS nulls, 100.0 * (count(*) - count(id_estacion)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'altitud' AS column_name, campana, count(*) AS rows, count(*) - count(altitud) AS nulls, 100.0 * (count(*) - count(altitud)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'variedad' AS column_name, campana, count(*) AS rows, count(*) - count(variedad) AS nulls, 100.0 * (count(*) - count(variedad)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'modo' AS column_name, campana, count(*) AS rows, count(*) - count(modo) AS nulls, 100.0 * (count(*) - count(modo)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'tipo' AS column_name, campana, count(*) AS rows, count(*) - count(tipo) AS nulls, 100.0 * (count(*) - count(tipo)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'color' AS column_name, campana, count(*) AS rows, count(*) - count(color) AS nulls, 100.0 * (count(*) - count(color)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'superficie' AS column_name, campana, count(*) AS rows, count(*) - count(superficie) AS nulls, 100.0 * (count(*) - count(superficie)) / count(*) AS null_pct FROM harvest GROUP BY campana
UNION ALL SELECT 'produccion' AS column_name, campana, count(*) AS rows, count(*) - count(produccion) AS nulls, 100.0 * (count(*) - count(produccion)) / count(*) AS null_pct FROM harvest GROUP BY campana
