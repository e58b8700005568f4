-- Yield per hectare and logs of harvest and area.
WITH clean AS ({{clean_harvest}})
SELECT *, produccion / NULLIF(superficie, 0) AS prod_he,
  CASE WHEN produccion > 0 THEN ln(produccion) END AS log_produccion,
  CASE WHEN produccion >= 0 THEN ln(1 + produccion) END AS log1p_produccion,
  CASE WHEN superficie > 0 THEN ln(superficie) END AS log_superficie
FROM clean
