-- Harvest one and two rows back within the plot and the absolute change from the previous one.
WITH clean AS ({{clean_harvest}})
SELECT *, lag(produccion, 1) OVER w AS prod_lag1, lag(produccion, 2) OVER w AS prod_lag2,
  abs(lag(produccion, 1) OVER w - produccion) AS prod_abs_change
FROM clean
WINDOW w AS (PARTITION BY id_finca, variedad, modo ORDER BY campana, superficie NULLS FIRST,
             produccion NULLS FIRST, tipo NULLS FIRST, color NULLS FIRST, altitud NULLS FIRST)
