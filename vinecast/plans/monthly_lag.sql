-- Previous month present of every monthly measure within station and year.
SELECT id_estacion, year, month,
  lag(MeanDewpointLocalDayAvg) OVER w AS MeanDewpointLocalDayAvg_lag1,
  lag(MeanEvapotranspirationLocalDayAvg) OVER w AS MeanEvapotranspirationLocalDayAvg_lag1,
  lag(MeanFeelsLikeLocalDayAvg) OVER w AS MeanFeelsLikeLocalDayAvg_lag1,
  lag(MeanGlobalHorizontalIrradianceLocalDayAvg) OVER w AS MeanGlobalHorizontalIrradianceLocalDayAvg_lag1,
  lag(MeanGustLocalDayAvg) OVER w AS MeanGustLocalDayAvg_lag1,
  lag(MeanMSLPLocalDayAvg) OVER w AS MeanMSLPLocalDayAvg_lag1,
  lag(MeanPrecipAmountLocalDayAvg) OVER w AS MeanPrecipAmountLocalDayAvg_lag1,
  lag(MeanRelativeHumidityLocalDayAvg) OVER w AS MeanRelativeHumidityLocalDayAvg_lag1,
  lag(MeanSnowAmountLocalDayAvg) OVER w AS MeanSnowAmountLocalDayAvg_lag1,
  lag(MeanTemperatureLocalDayAvg) OVER w AS MeanTemperatureLocalDayAvg_lag1,
  lag(MeanUVIndexLocalDayAvg) OVER w AS MeanUVIndexLocalDayAvg_lag1,
  lag(MeanVisibilityLocalDayAvg) OVER w AS MeanVisibilityLocalDayAvg_lag1,
  lag(MeanWindSpeedLocalDayAvg) OVER w AS MeanWindSpeedLocalDayAvg_lag1,
  lag(MeanDewpointLocalDayMax) OVER w AS MeanDewpointLocalDayMax_lag1,
  lag(MeanEvapotranspirationLocalDayMax) OVER w AS MeanEvapotranspirationLocalDayMax_lag1,
  lag(MeanFeelsLikeLocalDayMax) OVER w AS MeanFeelsLikeLocalDayMax_lag1,
  lag(MeanGlobalHorizontalIrradianceLocalDayMax) OVER w AS MeanGlobalHorizontalIrradianceLocalDayMax_lag1,
  lag(MeanGustLocalDayMax) OVER w AS MeanGustLocalDayMax_lag1,
  lag(MeanMSLPLocalDayMax) OVER w AS MeanMSLPLocalDayMax_lag1,
  lag(MeanPrecipAmountLocalDayMax) OVER w AS MeanPrecipAmountLocalDayMax_lag1,
  lag(MeanRelativeHumidityLocalDayMax) OVER w AS MeanRelativeHumidityLocalDayMax_lag1,
  lag(MeanSnowAmountLocalDayMax) OVER w AS MeanSnowAmountLocalDayMax_lag1,
  lag(MeanTemperatureLocalDayMax) OVER w AS MeanTemperatureLocalDayMax_lag1,
  lag(MeanUVIndexLocalDayMax) OVER w AS MeanUVIndexLocalDayMax_lag1,
  lag(MeanVisibilityLocalDayMax) OVER w AS MeanVisibilityLocalDayMax_lag1,
  lag(MeanWindSpeedLocalDayMax) OVER w AS MeanWindSpeedLocalDayMax_lag1,
  lag(MeanDewpointLocalDayMin) OVER w AS MeanDewpointLocalDayMin_lag1,
  lag(MeanFeelsLikeLocalDayMin) OVER w AS MeanFeelsLikeLocalDayMin_lag1,
  lag(MeanGustLocalDayMin) OVER w AS MeanGustLocalDayMin_lag1,
  lag(MeanMSLPLocalDayMin) OVER w AS MeanMSLPLocalDayMin_lag1,
  lag(MeanRelativeHumidityLocalDayMin) OVER w AS MeanRelativeHumidityLocalDayMin_lag1,
  lag(MeanTemperatureLocalDayMin) OVER w AS MeanTemperatureLocalDayMin_lag1,
  lag(MeanVisibilityLocalDayMin) OVER w AS MeanVisibilityLocalDayMin_lag1,
  lag(MeanWindSpeedLocalDayMin) OVER w AS MeanWindSpeedLocalDayMin_lag1,
  lag(MeanTemperatureLocalAfternoonAvg) OVER w AS MeanTemperatureLocalAfternoonAvg_lag1,
  lag(MeanTemperatureLocalOvernightAvg) OVER w AS MeanTemperatureLocalOvernightAvg_lag1,
  lag(SumTotalPrecipAmountLocalDay) OVER w AS SumTotalPrecipAmountLocalDay_lag1,
  lag(SumTotalSnowAmountLocalDay) OVER w AS SumTotalSnowAmountLocalDay_lag1
FROM ({{monthly_rollup}})
WINDOW w AS (PARTITION BY id_estacion, year ORDER BY month)
