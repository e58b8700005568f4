-- Mean temperature by month and UTC hour, min-max scaled within each month.
WITH m AS (SELECT month(validTimeUtc) AS month, hour(validTimeUtc) AS hour, avg(temperature) AS mean_temperature
           FROM hourly_weather WHERE temperature IS NOT NULL GROUP BY ALL)
SELECT month, hour, mean_temperature,
  CASE WHEN max(mean_temperature) OVER (PARTITION BY month) > min(mean_temperature) OVER (PARTITION BY month)
       THEN (mean_temperature - min(mean_temperature) OVER (PARTITION BY month))
            / (max(mean_temperature) OVER (PARTITION BY month) - min(mean_temperature) OVER (PARTITION BY month))
  END AS scaled
FROM m
