-- Surplus rows per table for the whole row and for each candidate key.
SELECT 'harvest' AS table_name, '*' AS key_columns, (SELECT count(*) FROM harvest) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM harvest)) AS distinct_keys, (SELECT count(*) FROM harvest) - (SELECT count(*) FROM (SELECT DISTINCT * FROM harvest)) AS surplus
UNION ALL SELECT 'harvest' AS table_name, 'campana,id_finca,variedad,modo' AS key_columns, (SELECT count(*) FROM harvest) AS rows, (SELECT count(*) FROM (SELECT DISTINCT campana, id_finca, variedad, modo FROM harvest)) AS distinct_keys, (SELECT count(*) FROM harvest) - (SELECT count(*) FROM (SELECT DISTINCT campana, id_finca, variedad, modo FROM harvest)) AS surplus
UNION ALL SELECT 'harvest' AS table_name, 'campana,id_finca,variedad,modo,tipo,color' AS key_columns, (SELECT count(*) FROM harvest) AS rows, (SELECT count(*) FROM (SELECT DISTINCT campana, id_finca, variedad, modo, tipo, color FROM harvest)) AS distinct_keys, (SELECT count(*) FROM harvest) - (SELECT count(*) FROM (SELECT DISTINCT campana, id_finca, variedad, modo, tipo, color FROM harvest)) AS surplus
UNION ALL SELECT 'daily_weather' AS table_name, '*' AS key_columns, (SELECT count(*) FROM daily_weather) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_weather)) AS distinct_keys, (SELECT count(*) FROM daily_weather) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_weather)) AS surplus
UNION ALL SELECT 'daily_weather' AS table_name, 'id_estacion,date' AS key_columns, (SELECT count(*) FROM daily_weather) AS rows, (SELECT count(*) FROM (SELECT DISTINCT id_estacion, date FROM daily_weather)) AS distinct_keys, (SELECT count(*) FROM daily_weather) - (SELECT count(*) FROM (SELECT DISTINCT id_estacion, date FROM daily_weather)) AS surplus
UNION ALL SELECT 'hourly_weather' AS table_name, '*' AS key_columns, (SELECT count(*) FROM hourly_weather) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM hourly_weather)) AS distinct_keys, (SELECT count(*) FROM hourly_weather) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hourly_weather)) AS surplus
UNION ALL SELECT 'hourly_weather' AS table_name, 'id_estacion,validTimeUtc' AS key_columns, (SELECT count(*) FROM hourly_weather) AS rows, (SELECT count(*) FROM (SELECT DISTINCT id_estacion, validTimeUtc FROM hourly_weather)) AS distinct_keys, (SELECT count(*) FROM hourly_weather) - (SELECT count(*) FROM (SELECT DISTINCT id_estacion, validTimeUtc FROM hourly_weather)) AS surplus
UNION ALL SELECT 'prior_forecast' AS table_name, '*' AS key_columns, (SELECT count(*) FROM prior_forecast) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM prior_forecast)) AS distinct_keys, (SELECT count(*) FROM prior_forecast) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prior_forecast)) AS surplus
UNION ALL SELECT 'prior_forecast' AS table_name, 'id_finca,variedad,modo,tipo,color' AS key_columns, (SELECT count(*) FROM prior_forecast) AS rows, (SELECT count(*) FROM (SELECT DISTINCT id_finca, variedad, modo, tipo, color FROM prior_forecast)) AS distinct_keys, (SELECT count(*) FROM prior_forecast) - (SELECT count(*) FROM (SELECT DISTINCT id_finca, variedad, modo, tipo, color FROM prior_forecast)) AS surplus
