-- Monthly roll-up of daily weather per station, year and month.
WITH d AS (SELECT *, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day FROM daily_weather)
SELECT id_estacion, year(day) AS year, month(day) AS month,
  avg(DewpointLocalDayAvg) AS MeanDewpointLocalDayAvg,
  avg(EvapotranspirationLocalDayAvg) AS MeanEvapotranspirationLocalDayAvg,
  avg(FeelsLikeLocalDayAvg) AS MeanFeelsLikeLocalDayAvg,
  avg(GlobalHorizontalIrradianceLocalDayAvg) AS MeanGlobalHorizontalIrradianceLocalDayAvg,
  avg(GustLocalDayAvg) AS MeanGustLocalDayAvg,
  avg(MSLPLocalDayAvg) AS MeanMSLPLocalDayAvg,
  avg(PrecipAmountLocalDayAvg) AS MeanPrecipAmountLocalDayAvg,
  avg(RelativeHumidityLocalDayAvg) AS MeanRelativeHumidityLocalDayAvg,
  avg(SnowAmountLocalDayAvg) AS MeanSnowAmountLocalDayAvg,
  avg(TemperatureLocalDayAvg) AS MeanTemperatureLocalDayAvg,
  avg(UVIndexLocalDayAvg) AS MeanUVIndexLocalDayAvg,
  avg(VisibilityLocalDayAvg) AS MeanVisibilityLocalDayAvg,
  avg(WindSpeedLocalDayAvg) AS MeanWindSpeedLocalDayAvg,
  avg(DewpointLocalDayMax) AS MeanDewpointLocalDayMax,
  avg(EvapotranspirationLocalDayMax) AS MeanEvapotranspirationLocalDayMax,
  avg(FeelsLikeLocalDayMax) AS MeanFeelsLikeLocalDayMax,
  avg(GlobalHorizontalIrradianceLocalDayMax) AS MeanGlobalHorizontalIrradianceLocalDayMax,
  avg(GustLocalDayMax) AS MeanGustLocalDayMax,
  avg(MSLPLocalDayMax) AS MeanMSLPLocalDayMax,
  avg(PrecipAmountLocalDayMax) AS MeanPrecipAmountLocalDayMax,
  avg(RelativeHumidityLocalDayMax) AS MeanRelativeHumidityLocalDayMax,
  avg(SnowAmountLocalDayMax) AS MeanSnowAmountLocalDayMax,
  avg(TemperatureLocalDayMax) AS MeanTemperatureLocalDayMax,
  avg(UVIndexLocalDayMax) AS MeanUVIndexLocalDayMax,
  avg(VisibilityLocalDayMax) AS MeanVisibilityLocalDayMax,
  avg(WindSpeedLocalDayMax) AS MeanWindSpeedLocalDayMax,
  avg(DewpointLocalDayMin) AS MeanDewpointLocalDayMin,
  avg(FeelsLikeLocalDayMin) AS MeanFeelsLikeLocalDayMin,
  avg(GustLocalDayMin) AS MeanGustLocalDayMin,
  avg(MSLPLocalDayMin) AS MeanMSLPLocalDayMin,
  avg(RelativeHumidityLocalDayMin) AS MeanRelativeHumidityLocalDayMin,
  avg(TemperatureLocalDayMin) AS MeanTemperatureLocalDayMin,
  avg(VisibilityLocalDayMin) AS MeanVisibilityLocalDayMin,
  avg(WindSpeedLocalDayMin) AS MeanWindSpeedLocalDayMin,
  avg(TemperatureLocalAfternoonAvg) AS MeanTemperatureLocalAfternoonAvg,
  avg(TemperatureLocalOvernightAvg) AS MeanTemperatureLocalOvernightAvg,
  coalesce(sum(24 * PrecipAmountLocalDayAvg), 0) AS SumTotalPrecipAmountLocalDay,
  coalesce(sum(24 * SnowAmountLocalDayAvg), 0) AS SumTotalSnowAmountLocalDay
FROM d GROUP BY id_estacion, year(day), month(day)
