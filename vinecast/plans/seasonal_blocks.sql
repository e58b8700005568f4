-- UV-index sums and means over months 1-3 ("Summer") and 4-6 ("Winter").
WITH t AS ({{daily_weather_table}}),
b AS (SELECT year, id_estacion,
    MeanUVIndexLocalDayAvg[1:3] || MeanUVIndexLocalDayMax[1:3] AS s,
    MeanUVIndexLocalDayAvg[4:6] || MeanUVIndexLocalDayMax[4:6] AS w
  FROM t)
SELECT year, id_estacion,
  coalesce(list_sum(s), 0) AS UVIndexSummerSum, coalesce(list_sum(w), 0) AS UVIndexWinterSum,
  list_avg(s) AS UVIndexSummerAvg, list_avg(w) AS UVIndexWinterAvg
FROM b
