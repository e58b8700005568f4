-- RMSE, MAPE and area-rescaled RMSE of the group-mean baseline.
WITH p AS (SELECT * FROM ({{group_mean_baseline}}) WHERE produccion IS NOT NULL AND prediction IS NOT NULL)
SELECT count(*) AS n, sqrt(avg((produccion - prediction) ^ 2)) AS rmse,
  avg(abs(produccion - prediction) / greatest(abs(produccion), 2.220446049250313e-16)) AS mape,
  sqrt(avg(((produccion - prediction) * superficie) ^ 2) FILTER (WHERE superficie IS NOT NULL)) AS area_rmse
FROM p
