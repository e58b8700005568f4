-- The ten largest absolute season-on-season harvest changes within a plot.
WITH c AS (SELECT * FROM ({{season_abs_change}}) WHERE prod_abs_change IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY prod_abs_change DESC, campana, id_finca, variedad, modo, prod_lag1) AS INTEGER) AS rank,
  campana, id_finca, variedad, modo, produccion, prod_lag1, prod_abs_change
FROM c ORDER BY prod_abs_change DESC, campana, id_finca, variedad, modo, prod_lag1 LIMIT 10
