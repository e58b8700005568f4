-- Per harvest column: type, rows, nulls and distinct non-null values.
SELECT 'harvest' AS table_name, 'campana' AS column_name, 1 AS position, 'int' AS data_type, count(*) AS rows, count(*) - count(campana) AS nulls, count(DISTINCT campana) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'id_finca' AS column_name, 2 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) - count(id_finca) AS nulls, count(DISTINCT id_finca) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'id_zona' AS column_name, 3 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) - count(id_zona) AS nulls, count(DISTINCT id_zona) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'id_estacion' AS column_name, 4 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) - count(id_estacion) AS nulls, count(DISTINCT id_estacion) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'altitud' AS column_name, 5 AS position, 'string' AS data_type, count(*) AS rows, count(*) - count(altitud) AS nulls, count(DISTINCT altitud) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'variedad' AS column_name, 6 AS position, 'int' AS data_type, count(*) AS rows, count(*) - count(variedad) AS nulls, count(DISTINCT variedad) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'modo' AS column_name, 7 AS position, 'int' AS data_type, count(*) AS rows, count(*) - count(modo) AS nulls, count(DISTINCT modo) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'tipo' AS column_name, 8 AS position, 'int' AS data_type, count(*) AS rows, count(*) - count(tipo) AS nulls, count(DISTINCT tipo) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'color' AS column_name, 9 AS position, 'int' AS data_type, count(*) AS rows, count(*) - count(color) AS nulls, count(DISTINCT color) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'superficie' AS column_name, 10 AS position, 'double' AS data_type, count(*) AS rows, count(*) - count(superficie) AS nulls, count(DISTINCT superficie) AS distinct_values FROM harvest
UNION ALL SELECT 'harvest' AS table_name, 'produccion' AS column_name, 11 AS position, 'double' AS data_type, count(*) AS rows, count(*) - count(produccion) AS nulls, count(DISTINCT produccion) AS distinct_values FROM harvest
