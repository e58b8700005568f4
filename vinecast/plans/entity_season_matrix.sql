-- Farm by season harvest totals; non-positive or unknown totals are null.
WITH t AS (SELECT id_finca, campana, sum(produccion) AS t FROM harvest GROUP BY ALL)
SELECT id_finca,
  max(CASE WHEN campana = 14 AND t > 0 THEN t END) AS season_14, max(CASE WHEN campana = 15 AND t > 0 THEN t END) AS season_15,
  max(CASE WHEN campana = 16 AND t > 0 THEN t END) AS season_16, max(CASE WHEN campana = 17 AND t > 0 THEN t END) AS season_17,
  max(CASE WHEN campana = 18 AND t > 0 THEN t END) AS season_18, max(CASE WHEN campana = 19 AND t > 0 THEN t END) AS season_19,
  max(CASE WHEN campana = 20 AND t > 0 THEN t END) AS season_20, max(CASE WHEN campana = 21 AND t > 0 THEN t END) AS season_21,
  max(CASE WHEN campana = 22 AND t > 0 THEN t END) AS season_22
FROM t GROUP BY id_finca
