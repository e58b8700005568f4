-- The station-year daily table plus rain and snow totals across its six months.
SELECT *,
  list_avg(SumTotalPrecipAmountLocalDay) AS MeanPrecip,
  coalesce(list_sum(SumTotalPrecipAmountLocalDay), 0) AS TotalPrecip,
  list_stddev_samp(SumTotalPrecipAmountLocalDay) AS StdlPrecip,
  list_avg(SumTotalSnowAmountLocalDay) AS MeanSnow,
  coalesce(list_sum(SumTotalSnowAmountLocalDay), 0) AS TotalSnow
FROM ({{daily_weather_table}})
