-- The 28 panel features computed by definition: lags as window lags over the
-- plot, history and peer statistics by brute-force self-joins and windows,
-- then every remaining null set to -1.
WITH clean AS ({{clean_harvest}}),
base AS (SELECT *, produccion / NULLIF(superficie, 0) AS he FROM clean),
farm_season AS (
  SELECT id_finca, campana, coalesce(sum(superficie), 0) AS sup_tot_camp_finca,
         count(DISTINCT variedad) AS n_var_camp_finca
  FROM clean GROUP BY id_finca, campana
), farm AS (
  SELECT id_finca, avg(sup_tot_camp_finca) AS superficie_total FROM farm_season GROUP BY id_finca
), lags AS (
  SELECT *,
    coalesce(lag(produccion, 1) OVER w, -1) AS prod_shift1,
    coalesce(lag(produccion, 2) OVER w, -1) AS prod_shift2,
    coalesce(lag(superficie, 1) OVER w, -1) AS sup_shift1,
    coalesce(lag(superficie, 2) OVER w, -1) AS sup_shift2,
    coalesce(lag(he, 1) OVER w, -1) AS prod_he_shift1,
    coalesce(lag(he, 2) OVER w, -1) AS prod_he_shift2
  FROM base
  WINDOW w AS (PARTITION BY id_finca, variedad, modo ORDER BY campana, superficie NULLS FIRST,
               produccion NULLS FIRST, tipo NULLS FIRST, color NULLS FIRST, altitud NULLS FIRST)
), trend AS (
  SELECT *,
    CASE WHEN prod_shift1 > prod_shift2 THEN 1 ELSE 0 END AS prod_shift1_gt_shift2,
    greatest(prod_shift1, prod_shift2) AS prod_shift_max,
    prod_shift1 - prod_shift2 AS prod_shift_change,
    CASE WHEN prod_shift2 = -1 THEN prod_shift1 ELSE (prod_shift1 + prod_shift2) / 2 END AS prod_shift_avg,
    prod_he_shift1 - prod_he_shift2 AS prod_he_shift_change,
    CASE WHEN prod_he_shift2 = -1 THEN prod_he_shift1 ELSE (prod_he_shift1 + prod_he_shift2) / 2 END AS prod_he_shift_avg
  FROM lags
), growth AS (
  SELECT *, avg(prod_shift1_gt_shift2) OVER (PARTITION BY campana, id_estacion) AS prod_est_mean_change FROM trend
), hist_vz AS (
  SELECT a.variedad, a.modo, a.id_zona, a.campana, avg(b.prod_he_shift1) AS m,
         CASE WHEN count(*) = 1 THEN -1 ELSE stddev_samp(b.prod_he_shift1) END AS sd
  FROM (SELECT DISTINCT variedad, modo, id_zona, campana FROM trend) a
  JOIN trend b ON b.variedad = a.variedad AND b.modo = a.modo AND b.id_zona = a.id_zona AND b.campana <= a.campana
  GROUP BY ALL
), hist_v AS (
  SELECT a.variedad, a.modo, a.campana, avg(b.prod_he_shift1) AS m,
         CASE WHEN count(*) = 1 THEN -1 ELSE stddev_samp(b.prod_he_shift1) END AS sd
  FROM (SELECT DISTINCT variedad, modo, campana FROM trend) a
  JOIN trend b ON b.variedad = a.variedad AND b.modo = a.modo AND b.campana <= a.campana
  GROUP BY ALL
), tot_fv AS (
  SELECT id_finca, variedad, campana, coalesce(sum(produccion), 0) AS t FROM clean GROUP BY ALL
), lag_fv AS (
  SELECT id_finca, variedad, campana,
    coalesce(lag(t, 1) OVER (PARTITION BY id_finca, variedad ORDER BY campana), -1) AS prod_var_shift_1,
    coalesce(lag(t, 2) OVER (PARTITION BY id_finca, variedad ORDER BY campana), -1) AS prod_var_shift_2
  FROM tot_fv
), tot_f AS (
  SELECT id_finca, campana, coalesce(sum(produccion), 0) AS t FROM clean GROUP BY ALL
), lag_f AS (
  SELECT id_finca, campana,
    coalesce(lag(t, 1) OVER (PARTITION BY id_finca ORDER BY campana), -1) AS prod_finca_shift_1,
    coalesce(lag(t, 2) OVER (PARTITION BY id_finca ORDER BY campana), -1) AS prod_finca_shift_2
  FROM tot_f
), peers AS (
  SELECT *,
    avg(prod_he_shift1) OVER z AS prod_he_zone_mean,
    CASE WHEN count(*) OVER z = 1 THEN -1 ELSE stddev_samp(prod_he_shift1) OVER z END AS prod_he_zone_std,
    avg(prod_he_shift1) OVER v AS prod_he_var_mean,
    CASE WHEN count(*) OVER v = 1 THEN -1 ELSE stddev_samp(prod_he_shift1) OVER v END AS prod_he_var_std
  FROM growth
  WINDOW z AS (PARTITION BY campana, variedad, modo, id_zona), v AS (PARTITION BY campana, variedad, modo)
), first_season AS (SELECT min(campana) AS c0 FROM clean)
SELECT p.campana, p.id_finca, p.id_zona, p.id_estacion, coalesce(p.altitud, -1) AS altitud,
  p.variedad, p.modo, p.tipo, p.color, coalesce(p.superficie, -1) AS superficie,
  coalesce(p.produccion, -1) AS produccion,
  fs.sup_tot_camp_finca, f.superficie_total, fs.n_var_camp_finca,
  p.prod_shift1, p.prod_shift2, p.sup_shift1, p.sup_shift2, p.prod_shift1_gt_shift2,
  p.prod_shift_max, p.prod_shift_change, p.prod_shift_avg, p.prod_est_mean_change,
  p.prod_he_shift1, p.prod_he_shift2, p.prod_he_shift_change, p.prod_he_shift_avg,
  CASE WHEN p.campana = c0 THEN -1 ELSE coalesce(hz.m, -1) END AS prod_he_var_zone_mean_hist,
  CASE WHEN p.campana = c0 THEN -1 ELSE coalesce(hz.sd, -1) END AS prod_he_var_zone_std_hist,
  CASE WHEN p.campana = c0 THEN -1 ELSE coalesce(hv.m, -1) END AS prod_he_var_mean_hist,
  CASE WHEN p.campana = c0 THEN -1 ELSE coalesce(hv.sd, -1) END AS prod_he_var_std_hist,
  lfv.prod_var_shift_1, lfv.prod_var_shift_2,
  coalesce(p.prod_he_zone_mean, -1) AS prod_he_zone_mean, coalesce(p.prod_he_zone_std, -1) AS prod_he_zone_std,
  coalesce(p.prod_he_var_mean, -1) AS prod_he_var_mean, coalesce(p.prod_he_var_std, -1) AS prod_he_var_std,
  lf.prod_finca_shift_1, lf.prod_finca_shift_2
FROM peers p
CROSS JOIN first_season
JOIN farm_season fs ON fs.id_finca = p.id_finca AND fs.campana = p.campana
JOIN farm f ON f.id_finca = p.id_finca
JOIN hist_vz hz ON hz.variedad = p.variedad AND hz.modo = p.modo AND hz.id_zona = p.id_zona AND hz.campana = p.campana
JOIN hist_v hv ON hv.variedad = p.variedad AND hv.modo = p.modo AND hv.campana = p.campana
JOIN lag_fv lfv ON lfv.id_finca = p.id_finca AND lfv.variedad = p.variedad AND lfv.campana = p.campana
JOIN lag_f lf ON lf.id_finca = p.id_finca AND lf.campana = p.campana
