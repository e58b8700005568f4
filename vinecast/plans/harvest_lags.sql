-- Harvest, area and yield lags one and two rows back within the plot, with trend columns.
WITH clean AS ({{clean_harvest}}),
l AS (SELECT *, coalesce(lag(produccion, 1) OVER w, -1) AS prod_shift1, coalesce(lag(produccion, 2) OVER w, -1) AS prod_shift2,
    coalesce(lag(superficie, 1) OVER w, -1) AS sup_shift1, coalesce(lag(superficie, 2) OVER w, -1) AS sup_shift2,
    coalesce(lag(produccion / NULLIF(superficie, 0), 1) OVER w, -1) AS prod_he_shift1,
    coalesce(lag(produccion / NULLIF(superficie, 0), 2) OVER w, -1) AS prod_he_shift2 FROM clean WINDOW w AS (PARTITION BY id_finca, variedad, modo ORDER BY campana, superficie NULLS FIRST,
             produccion NULLS FIRST, tipo NULLS FIRST, color NULLS FIRST, altitud NULLS FIRST))
SELECT campana, id_finca, id_zona, id_estacion, altitud, variedad, modo, tipo, color, superficie, produccion,
  prod_shift1, prod_shift2, sup_shift1, sup_shift2,
  CASE WHEN prod_shift1 > prod_shift2 THEN 1 ELSE 0 END AS prod_shift1_gt_shift2,
  greatest(prod_shift1, prod_shift2) AS prod_shift_max, prod_shift1 - prod_shift2 AS prod_shift_change,
  CASE WHEN prod_shift2 = -1 THEN prod_shift1 ELSE (prod_shift1 + prod_shift2) / 2 END AS prod_shift_avg,
  prod_he_shift1, prod_he_shift2, prod_he_shift1 - prod_he_shift2 AS prod_he_shift_change,
  CASE WHEN prod_he_shift2 = -1 THEN prod_he_shift1 ELSE (prod_he_shift1 + prod_he_shift2) / 2 END AS prod_he_shift_avg
FROM l
