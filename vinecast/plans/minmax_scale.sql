-- Season, area and lag-trend columns scaled to the range of the 14-21 feature rows.
WITH f AS ({{harvest_features}}),
r AS (SELECT min(campana) AS l1, max(campana) AS h1, min(superficie) AS l2, max(superficie) AS h2,
        min(prod_shift_max) AS l3, max(prod_shift_max) AS h3, min(prod_shift_avg) AS l4, max(prod_shift_avg) AS h4,
        min(prod_est_mean_change) AS l5, max(prod_est_mean_change) AS h5
      FROM f WHERE campana BETWEEN 14 AND 21)
SELECT campana, id_finca, id_zona, id_estacion, altitud, variedad, modo, tipo, color, superficie, produccion,
  CASE WHEN h1 > l1 THEN (campana - l1) / (h1 - l1) ELSE campana - l1 END AS campana_mm,
  CASE WHEN h2 > l2 THEN (superficie - l2) / (h2 - l2) ELSE superficie - l2 END AS superficie_mm,
  CASE WHEN h3 > l3 THEN (prod_shift_max - l3) / (h3 - l3) ELSE prod_shift_max - l3 END AS prod_shift_max_mm,
  CASE WHEN h4 > l4 THEN (prod_shift_avg - l4) / (h4 - l4) ELSE prod_shift_avg - l4 END AS prod_shift_avg_mm,
  CASE WHEN h5 > l5 THEN (prod_est_mean_change - l5) / (h5 - l5) ELSE prod_est_mean_change - l5 END AS prod_est_mean_change_mm
FROM f CROSS JOIN r
