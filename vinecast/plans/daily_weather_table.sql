-- January-June monthly weather per station and year, each measure a list of six months.
WITH m AS (SELECT * FROM ({{monthly_rollup}}) WHERE month BETWEEN 1 AND 6),
f AS (SELECT id_estacion, year, month,
  coalesce(MeanGustLocalDayAvg, 0) AS MeanGustLocalDayAvg,
  coalesce(MeanPrecipAmountLocalDayAvg, 0) AS MeanPrecipAmountLocalDayAvg,
  coalesce(MeanSnowAmountLocalDayAvg, 0) AS MeanSnowAmountLocalDayAvg,
  coalesce(MeanGustLocalDayMax, 0) AS MeanGustLocalDayMax,
  coalesce(MeanPrecipAmountLocalDayMax, 0) AS MeanPrecipAmountLocalDayMax,
  coalesce(MeanSnowAmountLocalDayMax, 0) AS MeanSnowAmountLocalDayMax,
  coalesce(MeanGustLocalDayMin, 0) AS MeanGustLocalDayMin,
  coalesce(SumTotalPrecipAmountLocalDay, 0) AS SumTotalPrecipAmountLocalDay,
  coalesce(SumTotalSnowAmountLocalDay, 0) AS SumTotalSnowAmountLocalDay,
  coalesce(MeanDewpointLocalDayAvg, avg(MeanDewpointLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanDewpointLocalDayAvg,
  coalesce(MeanEvapotranspirationLocalDayAvg, avg(MeanEvapotranspirationLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanEvapotranspirationLocalDayAvg,
  coalesce(MeanFeelsLikeLocalDayAvg, avg(MeanFeelsLikeLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanFeelsLikeLocalDayAvg,
  coalesce(MeanGlobalHorizontalIrradianceLocalDayAvg, avg(MeanGlobalHorizontalIrradianceLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanGlobalHorizontalIrradianceLocalDayAvg,
  coalesce(MeanMSLPLocalDayAvg, avg(MeanMSLPLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanMSLPLocalDayAvg,
  coalesce(MeanRelativeHumidityLocalDayAvg, avg(MeanRelativeHumidityLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanRelativeHumidityLocalDayAvg,
  coalesce(MeanTemperatureLocalDayAvg, avg(MeanTemperatureLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanTemperatureLocalDayAvg,
  coalesce(MeanUVIndexLocalDayAvg, avg(MeanUVIndexLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanUVIndexLocalDayAvg,
  coalesce(MeanVisibilityLocalDayAvg, avg(MeanVisibilityLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanVisibilityLocalDayAvg,
  coalesce(MeanWindSpeedLocalDayAvg, avg(MeanWindSpeedLocalDayAvg) OVER (PARTITION BY id_estacion, month)) AS MeanWindSpeedLocalDayAvg,
  coalesce(MeanDewpointLocalDayMax, avg(MeanDewpointLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanDewpointLocalDayMax,
  coalesce(MeanEvapotranspirationLocalDayMax, avg(MeanEvapotranspirationLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanEvapotranspirationLocalDayMax,
  coalesce(MeanFeelsLikeLocalDayMax, avg(MeanFeelsLikeLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanFeelsLikeLocalDayMax,
  coalesce(MeanGlobalHorizontalIrradianceLocalDayMax, avg(MeanGlobalHorizontalIrradianceLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanGlobalHorizontalIrradianceLocalDayMax,
  coalesce(MeanMSLPLocalDayMax, avg(MeanMSLPLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanMSLPLocalDayMax,
  coalesce(MeanRelativeHumidityLocalDayMax, avg(MeanRelativeHumidityLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanRelativeHumidityLocalDayMax,
  coalesce(MeanTemperatureLocalDayMax, avg(MeanTemperatureLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanTemperatureLocalDayMax,
  coalesce(MeanUVIndexLocalDayMax, avg(MeanUVIndexLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanUVIndexLocalDayMax,
  coalesce(MeanVisibilityLocalDayMax, avg(MeanVisibilityLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanVisibilityLocalDayMax,
  coalesce(MeanWindSpeedLocalDayMax, avg(MeanWindSpeedLocalDayMax) OVER (PARTITION BY id_estacion, month)) AS MeanWindSpeedLocalDayMax,
  coalesce(MeanDewpointLocalDayMin, avg(MeanDewpointLocalDayMin) OVER (PARTITION BY id_estacion, month)) AS MeanDewpointLocalDayMin,
  coalesce(MeanFeelsLikeLocalDayMin, avg(MeanFeelsLikeLocalDayMin) OVER (PARTITION BY id_estacion, month)) AS MeanFeelsLikeLocalDayMin,
  coalesce(MeanMSLPLocalDayMin, avg(MeanMSLPLocalDayMin) OVER (PARTITION BY id_estacion, month)) AS MeanMSLPLocalDayMin,
  coalesce(MeanRelativeHumidityLocalDayMin, avg(MeanRelativeHumidityLocalDayMin) OVER (PARTITION BY id_estacion, month)) AS MeanRelativeHumidityLocalDayMin,
  coalesce(MeanTemperatureLocalDayMin, avg(MeanTemperatureLocalDayMin) OVER (PARTITION BY id_estacion, month)) AS MeanTemperatureLocalDayMin,
  coalesce(MeanVisibilityLocalDayMin, avg(MeanVisibilityLocalDayMin) OVER (PARTITION BY id_estacion, month)) AS MeanVisibilityLocalDayMin,
  coalesce(MeanWindSpeedLocalDayMin, avg(MeanWindSpeedLocalDayMin) OVER (PARTITION BY id_estacion, month)) AS MeanWindSpeedLocalDayMin,
  coalesce(MeanTemperatureLocalAfternoonAvg, avg(MeanTemperatureLocalAfternoonAvg) OVER (PARTITION BY id_estacion, month)) AS MeanTemperatureLocalAfternoonAvg,
  coalesce(MeanTemperatureLocalOvernightAvg, avg(MeanTemperatureLocalOvernightAvg) OVER (PARTITION BY id_estacion, month)) AS MeanTemperatureLocalOvernightAvg
FROM m),
g AS (SELECT y.year, y.id_estacion, mo.month
      FROM (SELECT DISTINCT year, id_estacion FROM f) y CROSS JOIN (SELECT unnest(range(1, 7)) AS month) mo),
e AS (SELECT g.year, g.id_estacion, g.month,
  coalesce(f.MeanDewpointLocalDayAvg, avg(f.MeanDewpointLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanDewpointLocalDayAvg,
  coalesce(f.MeanEvapotranspirationLocalDayAvg, avg(f.MeanEvapotranspirationLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanEvapotranspirationLocalDayAvg,
  coalesce(f.MeanFeelsLikeLocalDayAvg, avg(f.MeanFeelsLikeLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanFeelsLikeLocalDayAvg,
  coalesce(f.MeanGlobalHorizontalIrradianceLocalDayAvg, avg(f.MeanGlobalHorizontalIrradianceLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanGlobalHorizontalIrradianceLocalDayAvg,
  coalesce(f.MeanGustLocalDayAvg, avg(f.MeanGustLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanGustLocalDayAvg,
  coalesce(f.MeanMSLPLocalDayAvg, avg(f.MeanMSLPLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanMSLPLocalDayAvg,
  coalesce(f.MeanPrecipAmountLocalDayAvg, avg(f.MeanPrecipAmountLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanPrecipAmountLocalDayAvg,
  coalesce(f.MeanRelativeHumidityLocalDayAvg, avg(f.MeanRelativeHumidityLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanRelativeHumidityLocalDayAvg,
  coalesce(f.MeanSnowAmountLocalDayAvg, avg(f.MeanSnowAmountLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanSnowAmountLocalDayAvg,
  coalesce(f.MeanTemperatureLocalDayAvg, avg(f.MeanTemperatureLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanTemperatureLocalDayAvg,
  coalesce(f.MeanUVIndexLocalDayAvg, avg(f.MeanUVIndexLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanUVIndexLocalDayAvg,
  coalesce(f.MeanVisibilityLocalDayAvg, avg(f.MeanVisibilityLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanVisibilityLocalDayAvg,
  coalesce(f.MeanWindSpeedLocalDayAvg, avg(f.MeanWindSpeedLocalDayAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanWindSpeedLocalDayAvg,
  coalesce(f.MeanDewpointLocalDayMax, avg(f.MeanDewpointLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanDewpointLocalDayMax,
  coalesce(f.MeanEvapotranspirationLocalDayMax, avg(f.MeanEvapotranspirationLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanEvapotranspirationLocalDayMax,
  coalesce(f.MeanFeelsLikeLocalDayMax, avg(f.MeanFeelsLikeLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanFeelsLikeLocalDayMax,
  coalesce(f.MeanGlobalHorizontalIrradianceLocalDayMax, avg(f.MeanGlobalHorizontalIrradianceLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanGlobalHorizontalIrradianceLocalDayMax,
  coalesce(f.MeanGustLocalDayMax, avg(f.MeanGustLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanGustLocalDayMax,
  coalesce(f.MeanMSLPLocalDayMax, avg(f.MeanMSLPLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanMSLPLocalDayMax,
  coalesce(f.MeanPrecipAmountLocalDayMax, avg(f.MeanPrecipAmountLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanPrecipAmountLocalDayMax,
  coalesce(f.MeanRelativeHumidityLocalDayMax, avg(f.MeanRelativeHumidityLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanRelativeHumidityLocalDayMax,
  coalesce(f.MeanSnowAmountLocalDayMax, avg(f.MeanSnowAmountLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanSnowAmountLocalDayMax,
  coalesce(f.MeanTemperatureLocalDayMax, avg(f.MeanTemperatureLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanTemperatureLocalDayMax,
  coalesce(f.MeanUVIndexLocalDayMax, avg(f.MeanUVIndexLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanUVIndexLocalDayMax,
  coalesce(f.MeanVisibilityLocalDayMax, avg(f.MeanVisibilityLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanVisibilityLocalDayMax,
  coalesce(f.MeanWindSpeedLocalDayMax, avg(f.MeanWindSpeedLocalDayMax) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanWindSpeedLocalDayMax,
  coalesce(f.MeanDewpointLocalDayMin, avg(f.MeanDewpointLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanDewpointLocalDayMin,
  coalesce(f.MeanFeelsLikeLocalDayMin, avg(f.MeanFeelsLikeLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanFeelsLikeLocalDayMin,
  coalesce(f.MeanGustLocalDayMin, avg(f.MeanGustLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanGustLocalDayMin,
  coalesce(f.MeanMSLPLocalDayMin, avg(f.MeanMSLPLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanMSLPLocalDayMin,
  coalesce(f.MeanRelativeHumidityLocalDayMin, avg(f.MeanRelativeHumidityLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanRelativeHumidityLocalDayMin,
  coalesce(f.MeanTemperatureLocalDayMin, avg(f.MeanTemperatureLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanTemperatureLocalDayMin,
  coalesce(f.MeanVisibilityLocalDayMin, avg(f.MeanVisibilityLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanVisibilityLocalDayMin,
  coalesce(f.MeanWindSpeedLocalDayMin, avg(f.MeanWindSpeedLocalDayMin) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanWindSpeedLocalDayMin,
  coalesce(f.MeanTemperatureLocalAfternoonAvg, avg(f.MeanTemperatureLocalAfternoonAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanTemperatureLocalAfternoonAvg,
  coalesce(f.MeanTemperatureLocalOvernightAvg, avg(f.MeanTemperatureLocalOvernightAvg) OVER (PARTITION BY g.id_estacion, g.month)) AS MeanTemperatureLocalOvernightAvg,
  coalesce(f.SumTotalPrecipAmountLocalDay, avg(f.SumTotalPrecipAmountLocalDay) OVER (PARTITION BY g.id_estacion, g.month)) AS SumTotalPrecipAmountLocalDay,
  coalesce(f.SumTotalSnowAmountLocalDay, avg(f.SumTotalSnowAmountLocalDay) OVER (PARTITION BY g.id_estacion, g.month)) AS SumTotalSnowAmountLocalDay
FROM g LEFT JOIN f ON f.year = g.year AND f.id_estacion = g.id_estacion AND f.month = g.month)
SELECT year, id_estacion,
  list(MeanDewpointLocalDayAvg ORDER BY month) AS MeanDewpointLocalDayAvg,
  list(MeanEvapotranspirationLocalDayAvg ORDER BY month) AS MeanEvapotranspirationLocalDayAvg,
  list(MeanFeelsLikeLocalDayAvg ORDER BY month) AS MeanFeelsLikeLocalDayAvg,
  list(MeanGlobalHorizontalIrradianceLocalDayAvg ORDER BY month) AS MeanGlobalHorizontalIrradianceLocalDayAvg,
  list(MeanGustLocalDayAvg ORDER BY month) AS MeanGustLocalDayAvg,
  list(MeanMSLPLocalDayAvg ORDER BY month) AS MeanMSLPLocalDayAvg,
  list(MeanPrecipAmountLocalDayAvg ORDER BY month) AS MeanPrecipAmountLocalDayAvg,
  list(MeanRelativeHumidityLocalDayAvg ORDER BY month) AS MeanRelativeHumidityLocalDayAvg,
  list(MeanSnowAmountLocalDayAvg ORDER BY month) AS MeanSnowAmountLocalDayAvg,
  list(MeanTemperatureLocalDayAvg ORDER BY month) AS MeanTemperatureLocalDayAvg,
  list(MeanUVIndexLocalDayAvg ORDER BY month) AS MeanUVIndexLocalDayAvg,
  list(MeanVisibilityLocalDayAvg ORDER BY month) AS MeanVisibilityLocalDayAvg,
  list(MeanWindSpeedLocalDayAvg ORDER BY month) AS MeanWindSpeedLocalDayAvg,
  list(MeanDewpointLocalDayMax ORDER BY month) AS MeanDewpointLocalDayMax,
  list(MeanEvapotranspirationLocalDayMax ORDER BY month) AS MeanEvapotranspirationLocalDayMax,
  list(MeanFeelsLikeLocalDayMax ORDER BY month) AS MeanFeelsLikeLocalDayMax,
  list(MeanGlobalHorizontalIrradianceLocalDayMax ORDER BY month) AS MeanGlobalHorizontalIrradianceLocalDayMax,
  list(MeanGustLocalDayMax ORDER BY month) AS MeanGustLocalDayMax,
  list(MeanMSLPLocalDayMax ORDER BY month) AS MeanMSLPLocalDayMax,
  list(MeanPrecipAmountLocalDayMax ORDER BY month) AS MeanPrecipAmountLocalDayMax,
  list(MeanRelativeHumidityLocalDayMax ORDER BY month) AS MeanRelativeHumidityLocalDayMax,
  list(MeanSnowAmountLocalDayMax ORDER BY month) AS MeanSnowAmountLocalDayMax,
  list(MeanTemperatureLocalDayMax ORDER BY month) AS MeanTemperatureLocalDayMax,
  list(MeanUVIndexLocalDayMax ORDER BY month) AS MeanUVIndexLocalDayMax,
  list(MeanVisibilityLocalDayMax ORDER BY month) AS MeanVisibilityLocalDayMax,
  list(MeanWindSpeedLocalDayMax ORDER BY month) AS MeanWindSpeedLocalDayMax,
  list(MeanDewpointLocalDayMin ORDER BY month) AS MeanDewpointLocalDayMin,
  list(MeanFeelsLikeLocalDayMin ORDER BY month) AS MeanFeelsLikeLocalDayMin,
  list(MeanGustLocalDayMin ORDER BY month) AS MeanGustLocalDayMin,
  list(MeanMSLPLocalDayMin ORDER BY month) AS MeanMSLPLocalDayMin,
  list(MeanRelativeHumidityLocalDayMin ORDER BY month) AS MeanRelativeHumidityLocalDayMin,
  list(MeanTemperatureLocalDayMin ORDER BY month) AS MeanTemperatureLocalDayMin,
  list(MeanVisibilityLocalDayMin ORDER BY month) AS MeanVisibilityLocalDayMin,
  list(MeanWindSpeedLocalDayMin ORDER BY month) AS MeanWindSpeedLocalDayMin,
  list(MeanTemperatureLocalAfternoonAvg ORDER BY month) AS MeanTemperatureLocalAfternoonAvg,
  list(MeanTemperatureLocalOvernightAvg ORDER BY month) AS MeanTemperatureLocalOvernightAvg,
  list(SumTotalPrecipAmountLocalDay ORDER BY month) AS SumTotalPrecipAmountLocalDay,
  list(SumTotalSnowAmountLocalDay ORDER BY month) AS SumTotalSnowAmountLocalDay
FROM e GROUP BY year, id_estacion
