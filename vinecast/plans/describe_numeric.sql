-- Summary statistics of each numeric harvest column.
SELECT 'campana' AS column_name, count(campana) AS count, avg(campana) AS mean, stddev_samp(campana) AS std, min(campana)::DOUBLE AS min, quantile_cont(campana, 0.25) AS q25, quantile_cont(campana, 0.5) AS q50, quantile_cont(campana, 0.75) AS q75, max(campana)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'id_finca' AS column_name, count(id_finca) AS count, avg(id_finca) AS mean, stddev_samp(id_finca) AS std, min(id_finca)::DOUBLE AS min, quantile_cont(id_finca, 0.25) AS q25, quantile_cont(id_finca, 0.5) AS q50, quantile_cont(id_finca, 0.75) AS q75, max(id_finca)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'id_zona' AS column_name, count(id_zona) AS count, avg(id_zona) AS mean, stddev_samp(id_zona) AS std, min(id_zona)::DOUBLE AS min, quantile_cont(id_zona, 0.25) AS q25, quantile_cont(id_zona, 0.5) AS q50, quantile_cont(id_zona, 0.75) AS q75, max(id_zona)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'id_estacion' AS column_name, count(id_estacion) AS count, avg(id_estacion) AS mean, stddev_samp(id_estacion) AS std, min(id_estacion)::DOUBLE AS min, quantile_cont(id_estacion, 0.25) AS q25, quantile_cont(id_estacion, 0.5) AS q50, quantile_cont(id_estacion, 0.75) AS q75, max(id_estacion)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'variedad' AS column_name, count(variedad) AS count, avg(variedad) AS mean, stddev_samp(variedad) AS std, min(variedad)::DOUBLE AS min, quantile_cont(variedad, 0.25) AS q25, quantile_cont(variedad, 0.5) AS q50, quantile_cont(variedad, 0.75) AS q75, max(variedad)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'modo' AS column_name, count(modo) AS count, avg(modo) AS mean, stddev_samp(modo) AS std, min(modo)::DOUBLE AS min, quantile_cont(modo, 0.25) AS q25, quantile_cont(modo, 0.5) AS q50, quantile_cont(modo, 0.75) AS q75, max(modo)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'tipo' AS column_name, count(tipo) AS count, avg(tipo) AS mean, stddev_samp(tipo) AS std, min(tipo)::DOUBLE AS min, quantile_cont(tipo, 0.25) AS q25, quantile_cont(tipo, 0.5) AS q50, quantile_cont(tipo, 0.75) AS q75, max(tipo)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'color' AS column_name, count(color) AS count, avg(color) AS mean, stddev_samp(color) AS std, min(color)::DOUBLE AS min, quantile_cont(color, 0.25) AS q25, quantile_cont(color, 0.5) AS q50, quantile_cont(color, 0.75) AS q75, max(color)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'superficie' AS column_name, count(superficie) AS count, avg(superficie) AS mean, stddev_samp(superficie) AS std, min(superficie)::DOUBLE AS min, quantile_cont(superficie, 0.25) AS q25, quantile_cont(superficie, 0.5) AS q50, quantile_cont(superficie, 0.75) AS q75, max(superficie)::DOUBLE AS max FROM harvest
UNION ALL SELECT 'produccion' AS column_name, count(produccion) AS count, avg(produccion) AS mean, stddev_samp(produccion) AS std, min(produccion)::DOUBLE AS min, quantile_cont(produccion, 0.25) AS q25, quantile_cont(produccion, 0.5) AS q50, quantile_cont(produccion, 0.75) AS q75, max(produccion)::DOUBLE AS max FROM harvest
