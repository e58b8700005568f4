-- Panel feature rows left-joined to their station-season daily and hourly weather.
WITH hf AS ({{harvest_features}}),
df AS (SELECT id_estacion AS st, year % 2000 AS season,
         flatten([MeanDewpointLocalDayAvg, MeanEvapotranspirationLocalDayAvg, MeanFeelsLikeLocalDayAvg, MeanGlobalHorizontalIrradianceLocalDayAvg, MeanGustLocalDayAvg, MeanMSLPLocalDayAvg, MeanPrecipAmountLocalDayAvg, MeanRelativeHumidityLocalDayAvg, MeanSnowAmountLocalDayAvg, MeanTemperatureLocalDayAvg, MeanUVIndexLocalDayAvg, MeanVisibilityLocalDayAvg, MeanWindSpeedLocalDayAvg, MeanDewpointLocalDayMax, MeanEvapotranspirationLocalDayMax, MeanFeelsLikeLocalDayMax, MeanGlobalHorizontalIrradianceLocalDayMax, MeanGustLocalDayMax, MeanMSLPLocalDayMax, MeanPrecipAmountLocalDayMax, MeanRelativeHumidityLocalDayMax, MeanSnowAmountLocalDayMax, MeanTemperatureLocalDayMax, MeanUVIndexLocalDayMax, MeanVisibilityLocalDayMax, MeanWindSpeedLocalDayMax, MeanDewpointLocalDayMin, MeanFeelsLikeLocalDayMin, MeanGustLocalDayMin, MeanMSLPLocalDayMin, MeanRelativeHumidityLocalDayMin, MeanTemperatureLocalDayMin, MeanVisibilityLocalDayMin, MeanWindSpeedLocalDayMin, MeanTemperatureLocalAfternoonAvg, MeanTemperatureLocalOvernightAvg, SumTotalPrecipAmountLocalDay, SumTotalSnowAmountLocalDay, [MeanPrecip, TotalPrecip, StdlPrecip, MeanSnow, TotalSnow]]) AS daily_features
       FROM ({{daily_weather_features}})),
hw AS (SELECT id_estacion AS st, year % 2000 AS season, [temp_avg_daytime_month_1, temp_avg_daytime_month_2, temp_avg_daytime_month_3, temp_avg_daytime_month_4, temp_avg_daytime_month_5, temp_avg_daytime_month_6, temp_max_daytime_month_1, temp_max_daytime_month_2, temp_max_daytime_month_3, temp_max_daytime_month_4, temp_max_daytime_month_5, temp_max_daytime_month_6, temp_avg_nighttime_month_1, temp_avg_nighttime_month_2, temp_avg_nighttime_month_3, temp_avg_nighttime_month_4, temp_avg_nighttime_month_5, temp_avg_nighttime_month_6, temp_min_nighttime_month_1, temp_min_nighttime_month_2, temp_min_nighttime_month_3, temp_min_nighttime_month_4, temp_min_nighttime_month_5, temp_min_nighttime_month_6, MeanLightHours_month_1, MeanLightHours_month_2, MeanLightHours_month_3, MeanLightHours_month_4, MeanLightHours_month_5, MeanLightHours_month_6] AS hourly_features
       FROM ({{hourly_weather_features}}))
SELECT hf.*, df.daily_features, hw.hourly_features
FROM hf
LEFT JOIN df ON df.st = hf.id_estacion AND df.season = hf.campana
LEFT JOIN hw ON hw.st = hf.id_estacion AND hw.season = hf.campana
