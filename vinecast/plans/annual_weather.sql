-- One value per measure and station-season over January-June.
SELECT id_estacion, CAST(year % 2000 AS INTEGER) AS campana,
  coalesce(list_sum(MeanGustLocalDayAvg), 0) AS Gust,
  coalesce(list_sum(SumTotalPrecipAmountLocalDay), 0) AS lluvia,
  coalesce(list_sum(SumTotalSnowAmountLocalDay), 0) AS nieve,
  list_avg(MeanMSLPLocalDayAvg) AS MSLP,
  list_avg(MeanRelativeHumidityLocalDayAvg) AS Humidity,
  list_avg(MeanUVIndexLocalDayAvg) AS UVIndex,
  list_avg(MeanVisibilityLocalDayAvg) AS Visibility,
  list_avg(MeanWindSpeedLocalDayAvg) AS WindSpeed,
  list_avg(MeanTemperatureLocalAfternoonAvg) AS TemperatureLocalAfternoon,
  list_avg(MeanTemperatureLocalOvernightAvg) AS TemperatureLocalOvernight
FROM ({{daily_weather_table}})
