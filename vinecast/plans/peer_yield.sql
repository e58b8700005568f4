-- Mean and deviation of lagged yield among rows of the same season, variety and mode (and zone).
WITH l AS ({{harvest_lags}})
SELECT campana, id_finca, id_zona, id_estacion, altitud, variedad, modo, tipo, color, superficie, produccion,
  avg(prod_he_shift1) OVER z AS prod_he_zone_mean,
  CASE WHEN count(*) OVER z = 1 THEN -1 ELSE stddev_samp(prod_he_shift1) OVER z END AS prod_he_zone_std,
  avg(prod_he_shift1) OVER v AS prod_he_var_mean,
  CASE WHEN count(*) OVER v = 1 THEN -1 ELSE stddev_samp(prod_he_shift1) OVER v END AS prod_he_var_std
FROM l
WINDOW z AS (PARTITION BY campana, variedad, modo, id_zona), v AS (PARTITION BY campana, variedad, modo)
