-- Monthly hottest afternoon and coldest night per station, January to June.
WITH h AS (SELECT id_estacion, validTimeUtc::DATE AS date, hour(validTimeUtc) AS hr, temperature, uvIndex
      FROM hourly_weather WHERE month(validTimeUtc) BETWEEN 1 AND 6),
days AS (SELECT id_estacion, date,
    count(*) FILTER (WHERE hr BETWEEN 1 AND 5) > 0 AS has_n,
    count(*) FILTER (WHERE hr BETWEEN 12 AND 16) > 0 AS has_d,
    avg(temperature) FILTER (WHERE hr BETWEEN 12 AND 16) AS t_d,
    avg(temperature) FILTER (WHERE hr BETWEEN 1 AND 5) AS t_n,
    count(*) FILTER (WHERE uvIndex > 0) AS light
  FROM h GROUP BY id_estacion, date),
mm AS (SELECT id_estacion, year(date) AS year, month(date) AS month,
    max(t_d) AS max_12_to_16_temp, min(t_n) AS min_1_to_5_temp
  FROM days WHERE has_n AND has_d GROUP BY ALL)
SELECT id_estacion, year,
  coalesce(max_12_to_16_temp_month_1, avg(max_12_to_16_temp_month_1) OVER (PARTITION BY id_estacion)) AS max_12_to_16_temp_month_1,
  coalesce(max_12_to_16_temp_month_2, avg(max_12_to_16_temp_month_2) OVER (PARTITION BY id_estacion)) AS max_12_to_16_temp_month_2,
  coalesce(max_12_to_16_temp_month_3, avg(max_12_to_16_temp_month_3) OVER (PARTITION BY id_estacion)) AS max_12_to_16_temp_month_3,
  coalesce(max_12_to_16_temp_month_4, avg(max_12_to_16_temp_month_4) OVER (PARTITION BY id_estacion)) AS max_12_to_16_temp_month_4,
  coalesce(max_12_to_16_temp_month_5, avg(max_12_to_16_temp_month_5) OVER (PARTITION BY id_estacion)) AS max_12_to_16_temp_month_5,
  coalesce(max_12_to_16_temp_month_6, avg(max_12_to_16_temp_month_6) OVER (PARTITION BY id_estacion)) AS max_12_to_16_temp_month_6,
  coalesce(min_1_to_5_temp_month_1, avg(min_1_to_5_temp_month_1) OVER (PARTITION BY id_estacion)) AS min_1_to_5_temp_month_1,
  coalesce(min_1_to_5_temp_month_2, avg(min_1_to_5_temp_month_2) OVER (PARTITION BY id_estacion)) AS min_1_to_5_temp_month_2,
  coalesce(min_1_to_5_temp_month_3, avg(min_1_to_5_temp_month_3) OVER (PARTITION BY id_estacion)) AS min_1_to_5_temp_month_3,
  coalesce(min_1_to_5_temp_month_4, avg(min_1_to_5_temp_month_4) OVER (PARTITION BY id_estacion)) AS min_1_to_5_temp_month_4,
  coalesce(min_1_to_5_temp_month_5, avg(min_1_to_5_temp_month_5) OVER (PARTITION BY id_estacion)) AS min_1_to_5_temp_month_5,
  coalesce(min_1_to_5_temp_month_6, avg(min_1_to_5_temp_month_6) OVER (PARTITION BY id_estacion)) AS min_1_to_5_temp_month_6
FROM (SELECT id_estacion, year,
  max(CASE WHEN month = 1 THEN max_12_to_16_temp END) AS max_12_to_16_temp_month_1,
  max(CASE WHEN month = 2 THEN max_12_to_16_temp END) AS max_12_to_16_temp_month_2,
  max(CASE WHEN month = 3 THEN max_12_to_16_temp END) AS max_12_to_16_temp_month_3,
  max(CASE WHEN month = 4 THEN max_12_to_16_temp END) AS max_12_to_16_temp_month_4,
  max(CASE WHEN month = 5 THEN max_12_to_16_temp END) AS max_12_to_16_temp_month_5,
  max(CASE WHEN month = 6 THEN max_12_to_16_temp END) AS max_12_to_16_temp_month_6,
  max(CASE WHEN month = 1 THEN min_1_to_5_temp END) AS min_1_to_5_temp_month_1,
  max(CASE WHEN month = 2 THEN min_1_to_5_temp END) AS min_1_to_5_temp_month_2,
  max(CASE WHEN month = 3 THEN min_1_to_5_temp END) AS min_1_to_5_temp_month_3,
  max(CASE WHEN month = 4 THEN min_1_to_5_temp END) AS min_1_to_5_temp_month_4,
  max(CASE WHEN month = 5 THEN min_1_to_5_temp END) AS min_1_to_5_temp_month_5,
  max(CASE WHEN month = 6 THEN min_1_to_5_temp END) AS min_1_to_5_temp_month_6
FROM mm GROUP BY id_estacion, year)
