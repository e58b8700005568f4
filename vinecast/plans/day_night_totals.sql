-- Monthly rain and snow from daytime and night-time rates, January to June.
WITH d AS (SELECT *, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day FROM daily_weather),
m AS (SELECT id_estacion, year(day) AS year, month(day) AS month,
    sum(12 * coalesce(PrecipAmountLocalDaytimeAvg, 0) + 12 * coalesce(PrecipAmountLocalNighttimeAvg, 0)) AS TotalPrecip,
    sum(12 * coalesce(SnowAmountLocalDaytimeAvg, 0) + 12 * coalesce(SnowAmountLocalNighttimeAvg, 0)) AS TotalSnow
  FROM d WHERE month(day) BETWEEN 1 AND 6 GROUP BY ALL)
SELECT id_estacion, year,
  max(CASE WHEN month = 1 THEN TotalPrecip END) AS TotalPrecipMonth1,
  max(CASE WHEN month = 2 THEN TotalPrecip END) AS TotalPrecipMonth2,
  max(CASE WHEN month = 3 THEN TotalPrecip END) AS TotalPrecipMonth3,
  max(CASE WHEN month = 4 THEN TotalPrecip END) AS TotalPrecipMonth4,
  max(CASE WHEN month = 5 THEN TotalPrecip END) AS TotalPrecipMonth5,
  max(CASE WHEN month = 6 THEN TotalPrecip END) AS TotalPrecipMonth6,
  max(CASE WHEN month = 1 THEN TotalSnow END) AS TotalSnowMonth1,
  max(CASE WHEN month = 2 THEN TotalSnow END) AS TotalSnowMonth2,
  max(CASE WHEN month = 3 THEN TotalSnow END) AS TotalSnowMonth3,
  max(CASE WHEN month = 4 THEN TotalSnow END) AS TotalSnowMonth4,
  max(CASE WHEN month = 5 THEN TotalSnow END) AS TotalSnowMonth5,
  max(CASE WHEN month = 6 THEN TotalSnow END) AS TotalSnowMonth6
FROM m GROUP BY id_estacion, year
