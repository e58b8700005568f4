-- Expanding mean and deviation of lagged yield per variety and mode, with and without zone.
WITH l AS ({{harvest_lags}}),
c0 AS (SELECT min(campana) AS c0 FROM l),
hz AS (SELECT a.variedad, a.modo, a.id_zona, a.campana, avg(b.prod_he_shift1) AS m,
         CASE WHEN count(*) = 1 THEN -1 ELSE stddev_samp(b.prod_he_shift1) END AS sd
       FROM (SELECT DISTINCT variedad, modo, id_zona, campana FROM l) a
       JOIN l b ON b.variedad = a.variedad AND b.modo = a.modo AND b.id_zona = a.id_zona AND b.campana <= a.campana
       GROUP BY ALL),
hv AS (SELECT a.variedad, a.modo, a.campana, avg(b.prod_he_shift1) AS m,
         CASE WHEN count(*) = 1 THEN -1 ELSE stddev_samp(b.prod_he_shift1) END AS sd
       FROM (SELECT DISTINCT variedad, modo, campana FROM l) a
       JOIN l b ON b.variedad = a.variedad AND b.modo = a.modo AND b.campana <= a.campana GROUP BY ALL)
SELECT l.campana, l.id_finca, l.id_zona, l.id_estacion, l.altitud, l.variedad, l.modo, l.tipo, l.color,
  l.superficie, l.produccion,
  CASE WHEN l.campana = c0 THEN -1 ELSE hz.m END AS prod_he_var_zone_mean_hist,
  CASE WHEN l.campana = c0 THEN -1 ELSE hz.sd END AS prod_he_var_zone_std_hist,
  CASE WHEN l.campana = c0 THEN -1 ELSE hv.m END AS prod_he_var_mean_hist,
  CASE WHEN l.campana = c0 THEN -1 ELSE hv.sd END AS prod_he_var_std_hist
FROM l CROSS JOIN c0
JOIN hz ON hz.variedad = l.variedad AND hz.modo = l.modo AND hz.id_zona = l.id_zona AND hz.campana = l.campana
JOIN hv ON hv.variedad = l.variedad AND hv.modo = l.modo AND hv.campana = l.campana
