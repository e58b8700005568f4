-- Monthly afternoon temperature and light-hour features per station and year.
WITH h AS (SELECT id_estacion, validTimeUtc::DATE AS date, hour(validTimeUtc) AS hr, temperature, uvIndex
      FROM hourly_weather WHERE month(validTimeUtc) BETWEEN 1 AND 6),
days AS (SELECT id_estacion, date,
    count(*) FILTER (WHERE hr BETWEEN 1 AND 5) > 0 AS has_n,
    count(*) FILTER (WHERE hr BETWEEN 12 AND 16) > 0 AS has_d,
    avg(temperature) FILTER (WHERE hr BETWEEN 12 AND 16) AS t_d,
    avg(temperature) FILTER (WHERE hr BETWEEN 1 AND 5) AS t_n,
    count(*) FILTER (WHERE uvIndex > 0) AS light
  FROM h GROUP BY id_estacion, date),
tm AS (SELECT id_estacion, year(date) AS year, month(date) AS month,
    avg(t_d) AS temp_avg_daytime, max(t_d) AS temp_max_daytime,
    avg(t_d) AS temp_avg_nighttime, min(t_d) AS temp_min_nighttime
  FROM days WHERE has_n AND has_d GROUP BY ALL),
lm AS (SELECT id_estacion, year(date) AS year, month(date) AS month, avg(light) AS MeanLightHours
  FROM days GROUP BY ALL),
tw AS (SELECT id_estacion, year,
  coalesce(temp_avg_daytime_month_1, avg(temp_avg_daytime_month_1) OVER (PARTITION BY id_estacion)) AS temp_avg_daytime_month_1,
  coalesce(temp_avg_daytime_month_2, avg(temp_avg_daytime_month_2) OVER (PARTITION BY id_estacion)) AS temp_avg_daytime_month_2,
  coalesce(temp_avg_daytime_month_3, avg(temp_avg_daytime_month_3) OVER (PARTITION BY id_estacion)) AS temp_avg_daytime_month_3,
  coalesce(temp_avg_daytime_month_4, avg(temp_avg_daytime_month_4) OVER (PARTITION BY id_estacion)) AS temp_avg_daytime_month_4,
  coalesce(temp_avg_daytime_month_5, avg(temp_avg_daytime_month_5) OVER (PARTITION BY id_estacion)) AS temp_avg_daytime_month_5,
  coalesce(temp_avg_daytime_month_6, avg(temp_avg_daytime_month_6) OVER (PARTITION BY id_estacion)) AS temp_avg_daytime_month_6,
  coalesce(temp_max_daytime_month_1, avg(temp_max_daytime_month_1) OVER (PARTITION BY id_estacion)) AS temp_max_daytime_month_1,
  coalesce(temp_max_daytime_month_2, avg(temp_max_daytime_month_2) OVER (PARTITION BY id_estacion)) AS temp_max_daytime_month_2,
  coalesce(temp_max_daytime_month_3, avg(temp_max_daytime_month_3) OVER (PARTITION BY id_estacion)) AS temp_max_daytime_month_3,
  coalesce(temp_max_daytime_month_4, avg(temp_max_daytime_month_4) OVER (PARTITION BY id_estacion)) AS temp_max_daytime_month_4,
  coalesce(temp_max_daytime_month_5, avg(temp_max_daytime_month_5) OVER (PARTITION BY id_estacion)) AS temp_max_daytime_month_5,
  coalesce(temp_max_daytime_month_6, avg(temp_max_daytime_month_6) OVER (PARTITION BY id_estacion)) AS temp_max_daytime_month_6,
  coalesce(temp_avg_nighttime_month_1, avg(temp_avg_nighttime_month_1) OVER (PARTITION BY id_estacion)) AS temp_avg_nighttime_month_1,
  coalesce(temp_avg_nighttime_month_2, avg(temp_avg_nighttime_month_2) OVER (PARTITION BY id_estacion)) AS temp_avg_nighttime_month_2,
  coalesce(temp_avg_nighttime_month_3, avg(temp_avg_nighttime_month_3) OVER (PARTITION BY id_estacion)) AS temp_avg_nighttime_month_3,
  coalesce(temp_avg_nighttime_month_4, avg(temp_avg_nighttime_month_4) OVER (PARTITION BY id_estacion)) AS temp_avg_nighttime_month_4,
  coalesce(temp_avg_nighttime_month_5, avg(temp_avg_nighttime_month_5) OVER (PARTITION BY id_estacion)) AS temp_avg_nighttime_month_5,
  coalesce(temp_avg_nighttime_month_6, avg(temp_avg_nighttime_month_6) OVER (PARTITION BY id_estacion)) AS temp_avg_nighttime_month_6,
  coalesce(temp_min_nighttime_month_1, avg(temp_min_nighttime_month_1) OVER (PARTITION BY id_estacion)) AS temp_min_nighttime_month_1,
  coalesce(temp_min_nighttime_month_2, avg(temp_min_nighttime_month_2) OVER (PARTITION BY id_estacion)) AS temp_min_nighttime_month_2,
  coalesce(temp_min_nighttime_month_3, avg(temp_min_nighttime_month_3) OVER (PARTITION BY id_estacion)) AS temp_min_nighttime_month_3,
  coalesce(temp_min_nighttime_month_4, avg(temp_min_nighttime_month_4) OVER (PARTITION BY id_estacion)) AS temp_min_nighttime_month_4,
  coalesce(temp_min_nighttime_month_5, avg(temp_min_nighttime_month_5) OVER (PARTITION BY id_estacion)) AS temp_min_nighttime_month_5,
  coalesce(temp_min_nighttime_month_6, avg(temp_min_nighttime_month_6) OVER (PARTITION BY id_estacion)) AS temp_min_nighttime_month_6
FROM (SELECT id_estacion, year,
  max(CASE WHEN month = 1 THEN temp_avg_daytime END) AS temp_avg_daytime_month_1,
  max(CASE WHEN month = 2 THEN temp_avg_daytime END) AS temp_avg_daytime_month_2,
  max(CASE WHEN month = 3 THEN temp_avg_daytime END) AS temp_avg_daytime_month_3,
  max(CASE WHEN month = 4 THEN temp_avg_daytime END) AS temp_avg_daytime_month_4,
  max(CASE WHEN month = 5 THEN temp_avg_daytime END) AS temp_avg_daytime_month_5,
  max(CASE WHEN month = 6 THEN temp_avg_daytime END) AS temp_avg_daytime_month_6,
  max(CASE WHEN month = 1 THEN temp_max_daytime END) AS temp_max_daytime_month_1,
  max(CASE WHEN month = 2 THEN temp_max_daytime END) AS temp_max_daytime_month_2,
  max(CASE WHEN month = 3 THEN temp_max_daytime END) AS temp_max_daytime_month_3,
  max(CASE WHEN month = 4 THEN temp_max_daytime END) AS temp_max_daytime_month_4,
  max(CASE WHEN month = 5 THEN temp_max_daytime END) AS temp_max_daytime_month_5,
  max(CASE WHEN month = 6 THEN temp_max_daytime END) AS temp_max_daytime_month_6,
  max(CASE WHEN month = 1 THEN temp_avg_nighttime END) AS temp_avg_nighttime_month_1,
  max(CASE WHEN month = 2 THEN temp_avg_nighttime END) AS temp_avg_nighttime_month_2,
  max(CASE WHEN month = 3 THEN temp_avg_nighttime END) AS temp_avg_nighttime_month_3,
  max(CASE WHEN month = 4 THEN temp_avg_nighttime END) AS temp_avg_nighttime_month_4,
  max(CASE WHEN month = 5 THEN temp_avg_nighttime END) AS temp_avg_nighttime_month_5,
  max(CASE WHEN month = 6 THEN temp_avg_nighttime END) AS temp_avg_nighttime_month_6,
  max(CASE WHEN month = 1 THEN temp_min_nighttime END) AS temp_min_nighttime_month_1,
  max(CASE WHEN month = 2 THEN temp_min_nighttime END) AS temp_min_nighttime_month_2,
  max(CASE WHEN month = 3 THEN temp_min_nighttime END) AS temp_min_nighttime_month_3,
  max(CASE WHEN month = 4 THEN temp_min_nighttime END) AS temp_min_nighttime_month_4,
  max(CASE WHEN month = 5 THEN temp_min_nighttime END) AS temp_min_nighttime_month_5,
  max(CASE WHEN month = 6 THEN temp_min_nighttime END) AS temp_min_nighttime_month_6
FROM tm GROUP BY id_estacion, year)),
lw AS (SELECT id_estacion, year,
  coalesce(MeanLightHours_month_1, avg(MeanLightHours_month_1) OVER (PARTITION BY id_estacion)) AS MeanLightHours_month_1,
  coalesce(MeanLightHours_month_2, avg(MeanLightHours_month_2) OVER (PARTITION BY id_estacion)) AS MeanLightHours_month_2,
  coalesce(MeanLightHours_month_3, avg(MeanLightHours_month_3) OVER (PARTITION BY id_estacion)) AS MeanLightHours_month_3,
  coalesce(MeanLightHours_month_4, avg(MeanLightHours_month_4) OVER (PARTITION BY id_estacion)) AS MeanLightHours_month_4,
  coalesce(MeanLightHours_month_5, avg(MeanLightHours_month_5) OVER (PARTITION BY id_estacion)) AS MeanLightHours_month_5,
  coalesce(MeanLightHours_month_6, avg(MeanLightHours_month_6) OVER (PARTITION BY id_estacion)) AS MeanLightHours_month_6
FROM (SELECT id_estacion, year,
  max(CASE WHEN month = 1 THEN MeanLightHours END) AS MeanLightHours_month_1,
  max(CASE WHEN month = 2 THEN MeanLightHours END) AS MeanLightHours_month_2,
  max(CASE WHEN month = 3 THEN MeanLightHours END) AS MeanLightHours_month_3,
  max(CASE WHEN month = 4 THEN MeanLightHours END) AS MeanLightHours_month_4,
  max(CASE WHEN month = 5 THEN MeanLightHours END) AS MeanLightHours_month_5,
  max(CASE WHEN month = 6 THEN MeanLightHours END) AS MeanLightHours_month_6
FROM lm GROUP BY id_estacion, year))
SELECT id_estacion, year, temp_avg_daytime_month_1, temp_avg_daytime_month_2, temp_avg_daytime_month_3, temp_avg_daytime_month_4, temp_avg_daytime_month_5, temp_avg_daytime_month_6, temp_max_daytime_month_1, temp_max_daytime_month_2, temp_max_daytime_month_3, temp_max_daytime_month_4, temp_max_daytime_month_5, temp_max_daytime_month_6, temp_avg_nighttime_month_1, temp_avg_nighttime_month_2, temp_avg_nighttime_month_3, temp_avg_nighttime_month_4, temp_avg_nighttime_month_5, temp_avg_nighttime_month_6, temp_min_nighttime_month_1, temp_min_nighttime_month_2, temp_min_nighttime_month_3, temp_min_nighttime_month_4, temp_min_nighttime_month_5, temp_min_nighttime_month_6, MeanLightHours_month_1, MeanLightHours_month_2, MeanLightHours_month_3, MeanLightHours_month_4, MeanLightHours_month_5, MeanLightHours_month_6
FROM tw JOIN lw USING (id_estacion, year)
