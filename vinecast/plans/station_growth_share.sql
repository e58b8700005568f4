-- Share of rows per season and station whose last harvest beat the one before.
WITH l AS ({{harvest_lags}})
SELECT campana, id_finca, id_zona, id_estacion, altitud, variedad, modo, tipo, color, superficie, produccion,
  avg(prod_shift1_gt_shift2) OVER (PARTITION BY campana, id_estacion) AS prod_est_mean_change
FROM l
