-- Correlation of every numeric modelling column with harvest, ranked by its absolute value.
WITH t AS ({{training_frame}}),
s AS (
  SELECT 'campana' AS feature, regr_count(produccion, campana) AS n, regr_sxy(produccion, campana) AS sxy, regr_sxx(produccion, campana) AS sxx, regr_syy(produccion, campana) AS syy FROM t
  UNION ALL SELECT 'altitud' AS feature, regr_count(produccion, altitud) AS n, regr_sxy(produccion, altitud) AS sxy, regr_sxx(produccion, altitud) AS sxx, regr_syy(produccion, altitud) AS syy FROM t
  UNION ALL SELECT 'superficie' AS feature, regr_count(produccion, superficie) AS n, regr_sxy(produccion, superficie) AS sxy, regr_sxx(produccion, superficie) AS sxx, regr_syy(produccion, superficie) AS syy FROM t
  UNION ALL SELECT 'sup_tot_camp_finca' AS feature, regr_count(produccion, sup_tot_camp_finca) AS n, regr_sxy(produccion, sup_tot_camp_finca) AS sxy, regr_sxx(produccion, sup_tot_camp_finca) AS sxx, regr_syy(produccion, sup_tot_camp_finca) AS syy FROM t
  UNION ALL SELECT 'superficie_total' AS feature, regr_count(produccion, superficie_total) AS n, regr_sxy(produccion, superficie_total) AS sxy, regr_sxx(produccion, superficie_total) AS sxx, regr_syy(produccion, superficie_total) AS syy FROM t
  UNION ALL SELECT 'n_var_camp_finca' AS feature, regr_count(produccion, n_var_camp_finca) AS n, regr_sxy(produccion, n_var_camp_finca) AS sxy, regr_sxx(produccion, n_var_camp_finca) AS sxx, regr_syy(produccion, n_var_camp_finca) AS syy FROM t
  UNION ALL SELECT 'prod_shift1' AS feature, regr_count(produccion, prod_shift1) AS n, regr_sxy(produccion, prod_shift1) AS sxy, regr_sxx(produccion, prod_shift1) AS sxx, regr_syy(produccion, prod_shift1) AS syy FROM t
  UNION ALL SELECT 'prod_shift2' AS feature, regr_count(produccion, prod_shift2) AS n, regr_sxy(produccion, prod_shift2) AS sxy, regr_sxx(produccion, prod_shift2) AS sxx, regr_syy(produccion, prod_shift2) AS syy FROM t
  UNION ALL SELECT 'sup_shift1' AS feature, regr_count(produccion, sup_shift1) AS n, regr_sxy(produccion, sup_shift1) AS sxy, regr_sxx(produccion, sup_shift1) AS sxx, regr_syy(produccion, sup_shift1) AS syy FROM t
  UNION ALL SELECT 'sup_shift2' AS feature, regr_count(produccion, sup_shift2) AS n, regr_sxy(produccion, sup_shift2) AS sxy, regr_sxx(produccion, sup_shift2) AS sxx, regr_syy(produccion, sup_shift2) AS syy FROM t
  UNION ALL SELECT 'prod_shift_max' AS feature, regr_count(produccion, prod_shift_max) AS n, regr_sxy(produccion, prod_shift_max) AS sxy, regr_sxx(produccion, prod_shift_max) AS sxx, regr_syy(produccion, prod_shift_max) AS syy FROM t
  UNION ALL SELECT 'prod_shift_change' AS feature, regr_count(produccion, prod_shift_change) AS n, regr_sxy(produccion, prod_shift_change) AS sxy, regr_sxx(produccion, prod_shift_change) AS sxx, regr_syy(produccion, prod_shift_change) AS syy FROM t
  UNION ALL SELECT 'prod_shift_avg' AS feature, regr_count(produccion, prod_shift_avg) AS n, regr_sxy(produccion, prod_shift_avg) AS sxy, regr_sxx(produccion, prod_shift_avg) AS sxx, regr_syy(produccion, prod_shift_avg) AS syy FROM t
  UNION ALL SELECT 'prod_est_mean_change' AS feature, regr_count(produccion, prod_est_mean_change) AS n, regr_sxy(produccion, prod_est_mean_change) AS sxy, regr_sxx(produccion, prod_est_mean_change) AS sxx, regr_syy(produccion, prod_est_mean_change) AS syy FROM t
  UNION ALL SELECT 'prod_he_shift1' AS feature, regr_count(produccion, prod_he_shift1) AS n, regr_sxy(produccion, prod_he_shift1) AS sxy, regr_sxx(produccion, prod_he_shift1) AS sxx, regr_syy(produccion, prod_he_shift1) AS syy FROM t
  UNION ALL SELECT 'prod_he_shift2' AS feature, regr_count(produccion, prod_he_shift2) AS n, regr_sxy(produccion, prod_he_shift2) AS sxy, regr_sxx(produccion, prod_he_shift2) AS sxx, regr_syy(produccion, prod_he_shift2) AS syy FROM t
  UNION ALL SELECT 'prod_he_shift_change' AS feature, regr_count(produccion, prod_he_shift_change) AS n, regr_sxy(produccion, prod_he_shift_change) AS sxy, regr_sxx(produccion, prod_he_shift_change) AS sxx, regr_syy(produccion, prod_he_shift_change) AS syy FROM t
  UNION ALL SELECT 'prod_he_shift_avg' AS feature, regr_count(produccion, prod_he_shift_avg) AS n, regr_sxy(produccion, prod_he_shift_avg) AS sxy, regr_sxx(produccion, prod_he_shift_avg) AS sxx, regr_syy(produccion, prod_he_shift_avg) AS syy FROM t
  UNION ALL SELECT 'prod_he_var_zone_mean_hist' AS feature, regr_count(produccion, prod_he_var_zone_mean_hist) AS n, regr_sxy(produccion, prod_he_var_zone_mean_hist) AS sxy, regr_sxx(produccion, prod_he_var_zone_mean_hist) AS sxx, regr_syy(produccion, prod_he_var_zone_mean_hist) AS syy FROM t
  UNION ALL SELECT 'prod_he_var_zone_std_hist' AS feature, regr_count(produccion, prod_he_var_zone_std_hist) AS n, regr_sxy(produccion, prod_he_var_zone_std_hist) AS sxy, regr_sxx(produccion, prod_he_var_zone_std_hist) AS sxx, regr_syy(produccion, prod_he_var_zone_std_hist) AS syy FROM t
  UNION ALL SELECT 'prod_he_var_mean_hist' AS feature, regr_count(produccion, prod_he_var_mean_hist) AS n, regr_sxy(produccion, prod_he_var_mean_hist) AS sxy, regr_sxx(produccion, prod_he_var_mean_hist) AS sxx, regr_syy(produccion, prod_he_var_mean_hist) AS syy FROM t
  UNION ALL SELECT 'prod_he_var_std_hist' AS feature, regr_count(produccion, prod_he_var_std_hist) AS n, regr_sxy(produccion, prod_he_var_std_hist) AS sxy, regr_sxx(produccion, prod_he_var_std_hist) AS sxx, regr_syy(produccion, prod_he_var_std_hist) AS syy FROM t
  UNION ALL SELECT 'prod_var_shift_1' AS feature, regr_count(produccion, prod_var_shift_1) AS n, regr_sxy(produccion, prod_var_shift_1) AS sxy, regr_sxx(produccion, prod_var_shift_1) AS sxx, regr_syy(produccion, prod_var_shift_1) AS syy FROM t
  UNION ALL SELECT 'prod_var_shift_2' AS feature, regr_count(produccion, prod_var_shift_2) AS n, regr_sxy(produccion, prod_var_shift_2) AS sxy, regr_sxx(produccion, prod_var_shift_2) AS sxx, regr_syy(produccion, prod_var_shift_2) AS syy FROM t
  UNION ALL SELECT 'prod_he_zone_mean' AS feature, regr_count(produccion, prod_he_zone_mean) AS n, regr_sxy(produccion, prod_he_zone_mean) AS sxy, regr_sxx(produccion, prod_he_zone_mean) AS sxx, regr_syy(produccion, prod_he_zone_mean) AS syy FROM t
  UNION ALL SELECT 'prod_he_zone_std' AS feature, regr_count(produccion, prod_he_zone_std) AS n, regr_sxy(produccion, prod_he_zone_std) AS sxy, regr_sxx(produccion, prod_he_zone_std) AS sxx, regr_syy(produccion, prod_he_zone_std) AS syy FROM t
  UNION ALL SELECT 'prod_he_var_mean' AS feature, regr_count(produccion, prod_he_var_mean) AS n, regr_sxy(produccion, prod_he_var_mean) AS sxy, regr_sxx(produccion, prod_he_var_mean) AS sxx, regr_syy(produccion, prod_he_var_mean) AS syy FROM t
  UNION ALL SELECT 'prod_he_var_std' AS feature, regr_count(produccion, prod_he_var_std) AS n, regr_sxy(produccion, prod_he_var_std) AS sxy, regr_sxx(produccion, prod_he_var_std) AS sxx, regr_syy(produccion, prod_he_var_std) AS syy FROM t
  UNION ALL SELECT 'prod_finca_shift_1' AS feature, regr_count(produccion, prod_finca_shift_1) AS n, regr_sxy(produccion, prod_finca_shift_1) AS sxy, regr_sxx(produccion, prod_finca_shift_1) AS sxx, regr_syy(produccion, prod_finca_shift_1) AS syy FROM t
  UNION ALL SELECT 'prod_finca_shift_2' AS feature, regr_count(produccion, prod_finca_shift_2) AS n, regr_sxy(produccion, prod_finca_shift_2) AS sxy, regr_sxx(produccion, prod_finca_shift_2) AS sxx, regr_syy(produccion, prod_finca_shift_2) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[1]) AS n, regr_sxy(produccion, daily_features[1]) AS sxy, regr_sxx(produccion, daily_features[1]) AS sxx, regr_syy(produccion, daily_features[1]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[2]) AS n, regr_sxy(produccion, daily_features[2]) AS sxy, regr_sxx(produccion, daily_features[2]) AS sxx, regr_syy(produccion, daily_features[2]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[3]) AS n, regr_sxy(produccion, daily_features[3]) AS sxy, regr_sxx(produccion, daily_features[3]) AS sxx, regr_syy(produccion, daily_features[3]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[4]) AS n, regr_sxy(produccion, daily_features[4]) AS sxy, regr_sxx(produccion, daily_features[4]) AS sxx, regr_syy(produccion, daily_features[4]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[5]) AS n, regr_sxy(produccion, daily_features[5]) AS sxy, regr_sxx(produccion, daily_features[5]) AS sxx, regr_syy(produccion, daily_features[5]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[6]) AS n, regr_sxy(produccion, daily_features[6]) AS sxy, regr_sxx(produccion, daily_features[6]) AS sxx, regr_syy(produccion, daily_features[6]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[7]) AS n, regr_sxy(produccion, daily_features[7]) AS sxy, regr_sxx(produccion, daily_features[7]) AS sxx, regr_syy(produccion, daily_features[7]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[8]) AS n, regr_sxy(produccion, daily_features[8]) AS sxy, regr_sxx(produccion, daily_features[8]) AS sxx, regr_syy(produccion, daily_features[8]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[9]) AS n, regr_sxy(produccion, daily_features[9]) AS sxy, regr_sxx(produccion, daily_features[9]) AS sxx, regr_syy(produccion, daily_features[9]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[10]) AS n, regr_sxy(produccion, daily_features[10]) AS sxy, regr_sxx(produccion, daily_features[10]) AS sxx, regr_syy(produccion, daily_features[10]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[11]) AS n, regr_sxy(produccion, daily_features[11]) AS sxy, regr_sxx(produccion, daily_features[11]) AS sxx, regr_syy(produccion, daily_features[11]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[12]) AS n, regr_sxy(produccion, daily_features[12]) AS sxy, regr_sxx(produccion, daily_features[12]) AS sxx, regr_syy(produccion, daily_features[12]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[13]) AS n, regr_sxy(produccion, daily_features[13]) AS sxy, regr_sxx(produccion, daily_features[13]) AS sxx, regr_syy(produccion, daily_features[13]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[14]) AS n, regr_sxy(produccion, daily_features[14]) AS sxy, regr_sxx(produccion, daily_features[14]) AS sxx, regr_syy(produccion, daily_features[14]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[15]) AS n, regr_sxy(produccion, daily_features[15]) AS sxy, regr_sxx(produccion, daily_features[15]) AS sxx, regr_syy(produccion, daily_features[15]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[16]) AS n, regr_sxy(produccion, daily_features[16]) AS sxy, regr_sxx(produccion, daily_features[16]) AS sxx, regr_syy(produccion, daily_features[16]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[17]) AS n, regr_sxy(produccion, daily_features[17]) AS sxy, regr_sxx(produccion, daily_features[17]) AS sxx, regr_syy(produccion, daily_features[17]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[18]) AS n, regr_sxy(produccion, daily_features[18]) AS sxy, regr_sxx(produccion, daily_features[18]) AS sxx, regr_syy(produccion, daily_features[18]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[19]) AS n, regr_sxy(produccion, daily_features[19]) AS sxy, regr_sxx(produccion, daily_features[19]) AS sxx, regr_syy(produccion, daily_features[19]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[20]) AS n, regr_sxy(produccion, daily_features[20]) AS sxy, regr_sxx(produccion, daily_features[20]) AS sxx, regr_syy(produccion, daily_features[20]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[21]) AS n, regr_sxy(produccion, daily_features[21]) AS sxy, regr_sxx(produccion, daily_features[21]) AS sxx, regr_syy(produccion, daily_features[21]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[22]) AS n, regr_sxy(produccion, daily_features[22]) AS sxy, regr_sxx(produccion, daily_features[22]) AS sxx, regr_syy(produccion, daily_features[22]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[23]) AS n, regr_sxy(produccion, daily_features[23]) AS sxy, regr_sxx(produccion, daily_features[23]) AS sxx, regr_syy(produccion, daily_features[23]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[24]) AS n, regr_sxy(produccion, daily_features[24]) AS sxy, regr_sxx(produccion, daily_features[24]) AS sxx, regr_syy(produccion, daily_features[24]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[25]) AS n, regr_sxy(produccion, daily_features[25]) AS sxy, regr_sxx(produccion, daily_features[25]) AS sxx, regr_syy(produccion, daily_features[25]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[26]) AS n, regr_sxy(produccion, daily_features[26]) AS sxy, regr_sxx(produccion, daily_features[26]) AS sxx, regr_syy(produccion, daily_features[26]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[27]) AS n, regr_sxy(produccion, daily_features[27]) AS sxy, regr_sxx(produccion, daily_features[27]) AS sxx, regr_syy(produccion, daily_features[27]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[28]) AS n, regr_sxy(produccion, daily_features[28]) AS sxy, regr_sxx(produccion, daily_features[28]) AS sxx, regr_syy(produccion, daily_features[28]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[29]) AS n, regr_sxy(produccion, daily_features[29]) AS sxy, regr_sxx(produccion, daily_features[29]) AS sxx, regr_syy(produccion, daily_features[29]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[30]) AS n, regr_sxy(produccion, daily_features[30]) AS sxy, regr_sxx(produccion, daily_features[30]) AS sxx, regr_syy(produccion, daily_features[30]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[31]) AS n, regr_sxy(produccion, daily_features[31]) AS sxy, regr_sxx(produccion, daily_features[31]) AS sxx, regr_syy(produccion, daily_features[31]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[32]) AS n, regr_sxy(produccion, daily_features[32]) AS sxy, regr_sxx(produccion, daily_features[32]) AS sxx, regr_syy(produccion, daily_features[32]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[33]) AS n, regr_sxy(produccion, daily_features[33]) AS sxy, regr_sxx(produccion, daily_features[33]) AS sxx, regr_syy(produccion, daily_features[33]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[34]) AS n, regr_sxy(produccion, daily_features[34]) AS sxy, regr_sxx(produccion, daily_features[34]) AS sxx, regr_syy(produccion, daily_features[34]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[35]) AS n, regr_sxy(produccion, daily_features[35]) AS sxy, regr_sxx(produccion, daily_features[35]) AS sxx, regr_syy(produccion, daily_features[35]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[36]) AS n, regr_sxy(produccion, daily_features[36]) AS sxy, regr_sxx(produccion, daily_features[36]) AS sxx, regr_syy(produccion, daily_features[36]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[37]) AS n, regr_sxy(produccion, daily_features[37]) AS sxy, regr_sxx(produccion, daily_features[37]) AS sxx, regr_syy(produccion, daily_features[37]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[38]) AS n, regr_sxy(produccion, daily_features[38]) AS sxy, regr_sxx(produccion, daily_features[38]) AS sxx, regr_syy(produccion, daily_features[38]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[39]) AS n, regr_sxy(produccion, daily_features[39]) AS sxy, regr_sxx(produccion, daily_features[39]) AS sxx, regr_syy(produccion, daily_features[39]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[40]) AS n, regr_sxy(produccion, daily_features[40]) AS sxy, regr_sxx(produccion, daily_features[40]) AS sxx, regr_syy(produccion, daily_features[40]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[41]) AS n, regr_sxy(produccion, daily_features[41]) AS sxy, regr_sxx(produccion, daily_features[41]) AS sxx, regr_syy(produccion, daily_features[41]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[42]) AS n, regr_sxy(produccion, daily_features[42]) AS sxy, regr_sxx(produccion, daily_features[42]) AS sxx, regr_syy(produccion, daily_features[42]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[43]) AS n, regr_sxy(produccion, daily_features[43]) AS sxy, regr_sxx(produccion, daily_features[43]) AS sxx, regr_syy(produccion, daily_features[43]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[44]) AS n, regr_sxy(produccion, daily_features[44]) AS sxy, regr_sxx(produccion, daily_features[44]) AS sxx, regr_syy(produccion, daily_features[44]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[45]) AS n, regr_sxy(produccion, daily_features[45]) AS sxy, regr_sxx(produccion, daily_features[45]) AS sxx, regr_syy(produccion, daily_features[45]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[46]) AS n, regr_sxy(produccion, daily_features[46]) AS sxy, regr_sxx(produccion, daily_features[46]) AS sxx, regr_syy(produccion, daily_features[46]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[47]) AS n, regr_sxy(produccion, daily_features[47]) AS sxy, regr_sxx(produccion, daily_features[47]) AS sxx, regr_syy(produccion, daily_features[47]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[48]) AS n, regr_sxy(produccion, daily_features[48]) AS sxy, regr_sxx(produccion, daily_features[48]) AS sxx, regr_syy(produccion, daily_features[48]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[49]) AS n, regr_sxy(produccion, daily_features[49]) AS sxy, regr_sxx(produccion, daily_features[49]) AS sxx, regr_syy(produccion, daily_features[49]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[50]) AS n, regr_sxy(produccion, daily_features[50]) AS sxy, regr_sxx(produccion, daily_features[50]) AS sxx, regr_syy(produccion, daily_features[50]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[51]) AS n, regr_sxy(produccion, daily_features[51]) AS sxy, regr_sxx(produccion, daily_features[51]) AS sxx, regr_syy(produccion, daily_features[51]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[52]) AS n, regr_sxy(produccion, daily_features[52]) AS sxy, regr_sxx(produccion, daily_features[52]) AS sxx, regr_syy(produccion, daily_features[52]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[53]) AS n, regr_sxy(produccion, daily_features[53]) AS sxy, regr_sxx(produccion, daily_features[53]) AS sxx, regr_syy(produccion, daily_features[53]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[54]) AS n, regr_sxy(produccion, daily_features[54]) AS sxy, regr_sxx(produccion, daily_features[54]) AS sxx, regr_syy(produccion, daily_features[54]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[55]) AS n, regr_sxy(produccion, daily_features[55]) AS sxy, regr_sxx(produccion, daily_features[55]) AS sxx, regr_syy(produccion, daily_features[55]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[56]) AS n, regr_sxy(produccion, daily_features[56]) AS sxy, regr_sxx(produccion, daily_features[56]) AS sxx, regr_syy(produccion, daily_features[56]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[57]) AS n, regr_sxy(produccion, daily_features[57]) AS sxy, regr_sxx(produccion, daily_features[57]) AS sxx, regr_syy(produccion, daily_features[57]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[58]) AS n, regr_sxy(produccion, daily_features[58]) AS sxy, regr_sxx(produccion, daily_features[58]) AS sxx, regr_syy(produccion, daily_features[58]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[59]) AS n, regr_sxy(produccion, daily_features[59]) AS sxy, regr_sxx(produccion, daily_features[59]) AS sxx, regr_syy(produccion, daily_features[59]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[60]) AS n, regr_sxy(produccion, daily_features[60]) AS sxy, regr_sxx(produccion, daily_features[60]) AS sxx, regr_syy(produccion, daily_features[60]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[61]) AS n, regr_sxy(produccion, daily_features[61]) AS sxy, regr_sxx(produccion, daily_features[61]) AS sxx, regr_syy(produccion, daily_features[61]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[62]) AS n, regr_sxy(produccion, daily_features[62]) AS sxy, regr_sxx(produccion, daily_features[62]) AS sxx, regr_syy(produccion, daily_features[62]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[63]) AS n, regr_sxy(produccion, daily_features[63]) AS sxy, regr_sxx(produccion, daily_features[63]) AS sxx, regr_syy(produccion, daily_features[63]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[64]) AS n, regr_sxy(produccion, daily_features[64]) AS sxy, regr_sxx(produccion, daily_features[64]) AS sxx, regr_syy(produccion, daily_features[64]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[65]) AS n, regr_sxy(produccion, daily_features[65]) AS sxy, regr_sxx(produccion, daily_features[65]) AS sxx, regr_syy(produccion, daily_features[65]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[66]) AS n, regr_sxy(produccion, daily_features[66]) AS sxy, regr_sxx(produccion, daily_features[66]) AS sxx, regr_syy(produccion, daily_features[66]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[67]) AS n, regr_sxy(produccion, daily_features[67]) AS sxy, regr_sxx(produccion, daily_features[67]) AS sxx, regr_syy(produccion, daily_features[67]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[68]) AS n, regr_sxy(produccion, daily_features[68]) AS sxy, regr_sxx(produccion, daily_features[68]) AS sxx, regr_syy(produccion, daily_features[68]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[69]) AS n, regr_sxy(produccion, daily_features[69]) AS sxy, regr_sxx(produccion, daily_features[69]) AS sxx, regr_syy(produccion, daily_features[69]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[70]) AS n, regr_sxy(produccion, daily_features[70]) AS sxy, regr_sxx(produccion, daily_features[70]) AS sxx, regr_syy(produccion, daily_features[70]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[71]) AS n, regr_sxy(produccion, daily_features[71]) AS sxy, regr_sxx(produccion, daily_features[71]) AS sxx, regr_syy(produccion, daily_features[71]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[72]) AS n, regr_sxy(produccion, daily_features[72]) AS sxy, regr_sxx(produccion, daily_features[72]) AS sxx, regr_syy(produccion, daily_features[72]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayAvgMonth1' AS feature, regr_count(produccion, daily_features[73]) AS n, regr_sxy(produccion, daily_features[73]) AS sxy, regr_sxx(produccion, daily_features[73]) AS sxx, regr_syy(produccion, daily_features[73]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayAvgMonth2' AS feature, regr_count(produccion, daily_features[74]) AS n, regr_sxy(produccion, daily_features[74]) AS sxy, regr_sxx(produccion, daily_features[74]) AS sxx, regr_syy(produccion, daily_features[74]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayAvgMonth3' AS feature, regr_count(produccion, daily_features[75]) AS n, regr_sxy(produccion, daily_features[75]) AS sxy, regr_sxx(produccion, daily_features[75]) AS sxx, regr_syy(produccion, daily_features[75]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayAvgMonth4' AS feature, regr_count(produccion, daily_features[76]) AS n, regr_sxy(produccion, daily_features[76]) AS sxy, regr_sxx(produccion, daily_features[76]) AS sxx, regr_syy(produccion, daily_features[76]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayAvgMonth5' AS feature, regr_count(produccion, daily_features[77]) AS n, regr_sxy(produccion, daily_features[77]) AS sxy, regr_sxx(produccion, daily_features[77]) AS sxx, regr_syy(produccion, daily_features[77]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayAvgMonth6' AS feature, regr_count(produccion, daily_features[78]) AS n, regr_sxy(produccion, daily_features[78]) AS sxy, regr_sxx(produccion, daily_features[78]) AS sxx, regr_syy(produccion, daily_features[78]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[79]) AS n, regr_sxy(produccion, daily_features[79]) AS sxy, regr_sxx(produccion, daily_features[79]) AS sxx, regr_syy(produccion, daily_features[79]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[80]) AS n, regr_sxy(produccion, daily_features[80]) AS sxy, regr_sxx(produccion, daily_features[80]) AS sxx, regr_syy(produccion, daily_features[80]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[81]) AS n, regr_sxy(produccion, daily_features[81]) AS sxy, regr_sxx(produccion, daily_features[81]) AS sxx, regr_syy(produccion, daily_features[81]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[82]) AS n, regr_sxy(produccion, daily_features[82]) AS sxy, regr_sxx(produccion, daily_features[82]) AS sxx, regr_syy(produccion, daily_features[82]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[83]) AS n, regr_sxy(produccion, daily_features[83]) AS sxy, regr_sxx(produccion, daily_features[83]) AS sxx, regr_syy(produccion, daily_features[83]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[84]) AS n, regr_sxy(produccion, daily_features[84]) AS sxy, regr_sxx(produccion, daily_features[84]) AS sxx, regr_syy(produccion, daily_features[84]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[85]) AS n, regr_sxy(produccion, daily_features[85]) AS sxy, regr_sxx(produccion, daily_features[85]) AS sxx, regr_syy(produccion, daily_features[85]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[86]) AS n, regr_sxy(produccion, daily_features[86]) AS sxy, regr_sxx(produccion, daily_features[86]) AS sxx, regr_syy(produccion, daily_features[86]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[87]) AS n, regr_sxy(produccion, daily_features[87]) AS sxy, regr_sxx(produccion, daily_features[87]) AS sxx, regr_syy(produccion, daily_features[87]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[88]) AS n, regr_sxy(produccion, daily_features[88]) AS sxy, regr_sxx(produccion, daily_features[88]) AS sxx, regr_syy(produccion, daily_features[88]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[89]) AS n, regr_sxy(produccion, daily_features[89]) AS sxy, regr_sxx(produccion, daily_features[89]) AS sxx, regr_syy(produccion, daily_features[89]) AS syy FROM t
  UNION ALL SELECT 'MeanEvapotranspirationLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[90]) AS n, regr_sxy(produccion, daily_features[90]) AS sxy, regr_sxx(produccion, daily_features[90]) AS sxx, regr_syy(produccion, daily_features[90]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[91]) AS n, regr_sxy(produccion, daily_features[91]) AS sxy, regr_sxx(produccion, daily_features[91]) AS sxx, regr_syy(produccion, daily_features[91]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[92]) AS n, regr_sxy(produccion, daily_features[92]) AS sxy, regr_sxx(produccion, daily_features[92]) AS sxx, regr_syy(produccion, daily_features[92]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[93]) AS n, regr_sxy(produccion, daily_features[93]) AS sxy, regr_sxx(produccion, daily_features[93]) AS sxx, regr_syy(produccion, daily_features[93]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[94]) AS n, regr_sxy(produccion, daily_features[94]) AS sxy, regr_sxx(produccion, daily_features[94]) AS sxx, regr_syy(produccion, daily_features[94]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[95]) AS n, regr_sxy(produccion, daily_features[95]) AS sxy, regr_sxx(produccion, daily_features[95]) AS sxx, regr_syy(produccion, daily_features[95]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[96]) AS n, regr_sxy(produccion, daily_features[96]) AS sxy, regr_sxx(produccion, daily_features[96]) AS sxx, regr_syy(produccion, daily_features[96]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[97]) AS n, regr_sxy(produccion, daily_features[97]) AS sxy, regr_sxx(produccion, daily_features[97]) AS sxx, regr_syy(produccion, daily_features[97]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[98]) AS n, regr_sxy(produccion, daily_features[98]) AS sxy, regr_sxx(produccion, daily_features[98]) AS sxx, regr_syy(produccion, daily_features[98]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[99]) AS n, regr_sxy(produccion, daily_features[99]) AS sxy, regr_sxx(produccion, daily_features[99]) AS sxx, regr_syy(produccion, daily_features[99]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[100]) AS n, regr_sxy(produccion, daily_features[100]) AS sxy, regr_sxx(produccion, daily_features[100]) AS sxx, regr_syy(produccion, daily_features[100]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[101]) AS n, regr_sxy(produccion, daily_features[101]) AS sxy, regr_sxx(produccion, daily_features[101]) AS sxx, regr_syy(produccion, daily_features[101]) AS syy FROM t
  UNION ALL SELECT 'MeanGlobalHorizontalIrradianceLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[102]) AS n, regr_sxy(produccion, daily_features[102]) AS sxy, regr_sxx(produccion, daily_features[102]) AS sxx, regr_syy(produccion, daily_features[102]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[103]) AS n, regr_sxy(produccion, daily_features[103]) AS sxy, regr_sxx(produccion, daily_features[103]) AS sxx, regr_syy(produccion, daily_features[103]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[104]) AS n, regr_sxy(produccion, daily_features[104]) AS sxy, regr_sxx(produccion, daily_features[104]) AS sxx, regr_syy(produccion, daily_features[104]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[105]) AS n, regr_sxy(produccion, daily_features[105]) AS sxy, regr_sxx(produccion, daily_features[105]) AS sxx, regr_syy(produccion, daily_features[105]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[106]) AS n, regr_sxy(produccion, daily_features[106]) AS sxy, regr_sxx(produccion, daily_features[106]) AS sxx, regr_syy(produccion, daily_features[106]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[107]) AS n, regr_sxy(produccion, daily_features[107]) AS sxy, regr_sxx(produccion, daily_features[107]) AS sxx, regr_syy(produccion, daily_features[107]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[108]) AS n, regr_sxy(produccion, daily_features[108]) AS sxy, regr_sxx(produccion, daily_features[108]) AS sxx, regr_syy(produccion, daily_features[108]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[109]) AS n, regr_sxy(produccion, daily_features[109]) AS sxy, regr_sxx(produccion, daily_features[109]) AS sxx, regr_syy(produccion, daily_features[109]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[110]) AS n, regr_sxy(produccion, daily_features[110]) AS sxy, regr_sxx(produccion, daily_features[110]) AS sxx, regr_syy(produccion, daily_features[110]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[111]) AS n, regr_sxy(produccion, daily_features[111]) AS sxy, regr_sxx(produccion, daily_features[111]) AS sxx, regr_syy(produccion, daily_features[111]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[112]) AS n, regr_sxy(produccion, daily_features[112]) AS sxy, regr_sxx(produccion, daily_features[112]) AS sxx, regr_syy(produccion, daily_features[112]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[113]) AS n, regr_sxy(produccion, daily_features[113]) AS sxy, regr_sxx(produccion, daily_features[113]) AS sxx, regr_syy(produccion, daily_features[113]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[114]) AS n, regr_sxy(produccion, daily_features[114]) AS sxy, regr_sxx(produccion, daily_features[114]) AS sxx, regr_syy(produccion, daily_features[114]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[115]) AS n, regr_sxy(produccion, daily_features[115]) AS sxy, regr_sxx(produccion, daily_features[115]) AS sxx, regr_syy(produccion, daily_features[115]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[116]) AS n, regr_sxy(produccion, daily_features[116]) AS sxy, regr_sxx(produccion, daily_features[116]) AS sxx, regr_syy(produccion, daily_features[116]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[117]) AS n, regr_sxy(produccion, daily_features[117]) AS sxy, regr_sxx(produccion, daily_features[117]) AS sxx, regr_syy(produccion, daily_features[117]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[118]) AS n, regr_sxy(produccion, daily_features[118]) AS sxy, regr_sxx(produccion, daily_features[118]) AS sxx, regr_syy(produccion, daily_features[118]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[119]) AS n, regr_sxy(produccion, daily_features[119]) AS sxy, regr_sxx(produccion, daily_features[119]) AS sxx, regr_syy(produccion, daily_features[119]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecipAmountLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[120]) AS n, regr_sxy(produccion, daily_features[120]) AS sxy, regr_sxx(produccion, daily_features[120]) AS sxx, regr_syy(produccion, daily_features[120]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[121]) AS n, regr_sxy(produccion, daily_features[121]) AS sxy, regr_sxx(produccion, daily_features[121]) AS sxx, regr_syy(produccion, daily_features[121]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[122]) AS n, regr_sxy(produccion, daily_features[122]) AS sxy, regr_sxx(produccion, daily_features[122]) AS sxx, regr_syy(produccion, daily_features[122]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[123]) AS n, regr_sxy(produccion, daily_features[123]) AS sxy, regr_sxx(produccion, daily_features[123]) AS sxx, regr_syy(produccion, daily_features[123]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[124]) AS n, regr_sxy(produccion, daily_features[124]) AS sxy, regr_sxx(produccion, daily_features[124]) AS sxx, regr_syy(produccion, daily_features[124]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[125]) AS n, regr_sxy(produccion, daily_features[125]) AS sxy, regr_sxx(produccion, daily_features[125]) AS sxx, regr_syy(produccion, daily_features[125]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[126]) AS n, regr_sxy(produccion, daily_features[126]) AS sxy, regr_sxx(produccion, daily_features[126]) AS sxx, regr_syy(produccion, daily_features[126]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[127]) AS n, regr_sxy(produccion, daily_features[127]) AS sxy, regr_sxx(produccion, daily_features[127]) AS sxx, regr_syy(produccion, daily_features[127]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[128]) AS n, regr_sxy(produccion, daily_features[128]) AS sxy, regr_sxx(produccion, daily_features[128]) AS sxx, regr_syy(produccion, daily_features[128]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[129]) AS n, regr_sxy(produccion, daily_features[129]) AS sxy, regr_sxx(produccion, daily_features[129]) AS sxx, regr_syy(produccion, daily_features[129]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[130]) AS n, regr_sxy(produccion, daily_features[130]) AS sxy, regr_sxx(produccion, daily_features[130]) AS sxx, regr_syy(produccion, daily_features[130]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[131]) AS n, regr_sxy(produccion, daily_features[131]) AS sxy, regr_sxx(produccion, daily_features[131]) AS sxx, regr_syy(produccion, daily_features[131]) AS syy FROM t
  UNION ALL SELECT 'MeanSnowAmountLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[132]) AS n, regr_sxy(produccion, daily_features[132]) AS sxy, regr_sxx(produccion, daily_features[132]) AS sxx, regr_syy(produccion, daily_features[132]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[133]) AS n, regr_sxy(produccion, daily_features[133]) AS sxy, regr_sxx(produccion, daily_features[133]) AS sxx, regr_syy(produccion, daily_features[133]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[134]) AS n, regr_sxy(produccion, daily_features[134]) AS sxy, regr_sxx(produccion, daily_features[134]) AS sxx, regr_syy(produccion, daily_features[134]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[135]) AS n, regr_sxy(produccion, daily_features[135]) AS sxy, regr_sxx(produccion, daily_features[135]) AS sxx, regr_syy(produccion, daily_features[135]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[136]) AS n, regr_sxy(produccion, daily_features[136]) AS sxy, regr_sxx(produccion, daily_features[136]) AS sxx, regr_syy(produccion, daily_features[136]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[137]) AS n, regr_sxy(produccion, daily_features[137]) AS sxy, regr_sxx(produccion, daily_features[137]) AS sxx, regr_syy(produccion, daily_features[137]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[138]) AS n, regr_sxy(produccion, daily_features[138]) AS sxy, regr_sxx(produccion, daily_features[138]) AS sxx, regr_syy(produccion, daily_features[138]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[139]) AS n, regr_sxy(produccion, daily_features[139]) AS sxy, regr_sxx(produccion, daily_features[139]) AS sxx, regr_syy(produccion, daily_features[139]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[140]) AS n, regr_sxy(produccion, daily_features[140]) AS sxy, regr_sxx(produccion, daily_features[140]) AS sxx, regr_syy(produccion, daily_features[140]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[141]) AS n, regr_sxy(produccion, daily_features[141]) AS sxy, regr_sxx(produccion, daily_features[141]) AS sxx, regr_syy(produccion, daily_features[141]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[142]) AS n, regr_sxy(produccion, daily_features[142]) AS sxy, regr_sxx(produccion, daily_features[142]) AS sxx, regr_syy(produccion, daily_features[142]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[143]) AS n, regr_sxy(produccion, daily_features[143]) AS sxy, regr_sxx(produccion, daily_features[143]) AS sxx, regr_syy(produccion, daily_features[143]) AS syy FROM t
  UNION ALL SELECT 'MeanUVIndexLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[144]) AS n, regr_sxy(produccion, daily_features[144]) AS sxy, regr_sxx(produccion, daily_features[144]) AS sxx, regr_syy(produccion, daily_features[144]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[145]) AS n, regr_sxy(produccion, daily_features[145]) AS sxy, regr_sxx(produccion, daily_features[145]) AS sxx, regr_syy(produccion, daily_features[145]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[146]) AS n, regr_sxy(produccion, daily_features[146]) AS sxy, regr_sxx(produccion, daily_features[146]) AS sxx, regr_syy(produccion, daily_features[146]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[147]) AS n, regr_sxy(produccion, daily_features[147]) AS sxy, regr_sxx(produccion, daily_features[147]) AS sxx, regr_syy(produccion, daily_features[147]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[148]) AS n, regr_sxy(produccion, daily_features[148]) AS sxy, regr_sxx(produccion, daily_features[148]) AS sxx, regr_syy(produccion, daily_features[148]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[149]) AS n, regr_sxy(produccion, daily_features[149]) AS sxy, regr_sxx(produccion, daily_features[149]) AS sxx, regr_syy(produccion, daily_features[149]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[150]) AS n, regr_sxy(produccion, daily_features[150]) AS sxy, regr_sxx(produccion, daily_features[150]) AS sxx, regr_syy(produccion, daily_features[150]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMaxMonth1' AS feature, regr_count(produccion, daily_features[151]) AS n, regr_sxy(produccion, daily_features[151]) AS sxy, regr_sxx(produccion, daily_features[151]) AS sxx, regr_syy(produccion, daily_features[151]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMaxMonth2' AS feature, regr_count(produccion, daily_features[152]) AS n, regr_sxy(produccion, daily_features[152]) AS sxy, regr_sxx(produccion, daily_features[152]) AS sxx, regr_syy(produccion, daily_features[152]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMaxMonth3' AS feature, regr_count(produccion, daily_features[153]) AS n, regr_sxy(produccion, daily_features[153]) AS sxy, regr_sxx(produccion, daily_features[153]) AS sxx, regr_syy(produccion, daily_features[153]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMaxMonth4' AS feature, regr_count(produccion, daily_features[154]) AS n, regr_sxy(produccion, daily_features[154]) AS sxy, regr_sxx(produccion, daily_features[154]) AS sxx, regr_syy(produccion, daily_features[154]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMaxMonth5' AS feature, regr_count(produccion, daily_features[155]) AS n, regr_sxy(produccion, daily_features[155]) AS sxy, regr_sxx(produccion, daily_features[155]) AS sxx, regr_syy(produccion, daily_features[155]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMaxMonth6' AS feature, regr_count(produccion, daily_features[156]) AS n, regr_sxy(produccion, daily_features[156]) AS sxy, regr_sxx(produccion, daily_features[156]) AS sxx, regr_syy(produccion, daily_features[156]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[157]) AS n, regr_sxy(produccion, daily_features[157]) AS sxy, regr_sxx(produccion, daily_features[157]) AS sxx, regr_syy(produccion, daily_features[157]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[158]) AS n, regr_sxy(produccion, daily_features[158]) AS sxy, regr_sxx(produccion, daily_features[158]) AS sxx, regr_syy(produccion, daily_features[158]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[159]) AS n, regr_sxy(produccion, daily_features[159]) AS sxy, regr_sxx(produccion, daily_features[159]) AS sxx, regr_syy(produccion, daily_features[159]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[160]) AS n, regr_sxy(produccion, daily_features[160]) AS sxy, regr_sxx(produccion, daily_features[160]) AS sxx, regr_syy(produccion, daily_features[160]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[161]) AS n, regr_sxy(produccion, daily_features[161]) AS sxy, regr_sxx(produccion, daily_features[161]) AS sxx, regr_syy(produccion, daily_features[161]) AS syy FROM t
  UNION ALL SELECT 'MeanDewpointLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[162]) AS n, regr_sxy(produccion, daily_features[162]) AS sxy, regr_sxx(produccion, daily_features[162]) AS sxx, regr_syy(produccion, daily_features[162]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[163]) AS n, regr_sxy(produccion, daily_features[163]) AS sxy, regr_sxx(produccion, daily_features[163]) AS sxx, regr_syy(produccion, daily_features[163]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[164]) AS n, regr_sxy(produccion, daily_features[164]) AS sxy, regr_sxx(produccion, daily_features[164]) AS sxx, regr_syy(produccion, daily_features[164]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[165]) AS n, regr_sxy(produccion, daily_features[165]) AS sxy, regr_sxx(produccion, daily_features[165]) AS sxx, regr_syy(produccion, daily_features[165]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[166]) AS n, regr_sxy(produccion, daily_features[166]) AS sxy, regr_sxx(produccion, daily_features[166]) AS sxx, regr_syy(produccion, daily_features[166]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[167]) AS n, regr_sxy(produccion, daily_features[167]) AS sxy, regr_sxx(produccion, daily_features[167]) AS sxx, regr_syy(produccion, daily_features[167]) AS syy FROM t
  UNION ALL SELECT 'MeanFeelsLikeLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[168]) AS n, regr_sxy(produccion, daily_features[168]) AS sxy, regr_sxx(produccion, daily_features[168]) AS sxx, regr_syy(produccion, daily_features[168]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[169]) AS n, regr_sxy(produccion, daily_features[169]) AS sxy, regr_sxx(produccion, daily_features[169]) AS sxx, regr_syy(produccion, daily_features[169]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[170]) AS n, regr_sxy(produccion, daily_features[170]) AS sxy, regr_sxx(produccion, daily_features[170]) AS sxx, regr_syy(produccion, daily_features[170]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[171]) AS n, regr_sxy(produccion, daily_features[171]) AS sxy, regr_sxx(produccion, daily_features[171]) AS sxx, regr_syy(produccion, daily_features[171]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[172]) AS n, regr_sxy(produccion, daily_features[172]) AS sxy, regr_sxx(produccion, daily_features[172]) AS sxx, regr_syy(produccion, daily_features[172]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[173]) AS n, regr_sxy(produccion, daily_features[173]) AS sxy, regr_sxx(produccion, daily_features[173]) AS sxx, regr_syy(produccion, daily_features[173]) AS syy FROM t
  UNION ALL SELECT 'MeanGustLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[174]) AS n, regr_sxy(produccion, daily_features[174]) AS sxy, regr_sxx(produccion, daily_features[174]) AS sxx, regr_syy(produccion, daily_features[174]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[175]) AS n, regr_sxy(produccion, daily_features[175]) AS sxy, regr_sxx(produccion, daily_features[175]) AS sxx, regr_syy(produccion, daily_features[175]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[176]) AS n, regr_sxy(produccion, daily_features[176]) AS sxy, regr_sxx(produccion, daily_features[176]) AS sxx, regr_syy(produccion, daily_features[176]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[177]) AS n, regr_sxy(produccion, daily_features[177]) AS sxy, regr_sxx(produccion, daily_features[177]) AS sxx, regr_syy(produccion, daily_features[177]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[178]) AS n, regr_sxy(produccion, daily_features[178]) AS sxy, regr_sxx(produccion, daily_features[178]) AS sxx, regr_syy(produccion, daily_features[178]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[179]) AS n, regr_sxy(produccion, daily_features[179]) AS sxy, regr_sxx(produccion, daily_features[179]) AS sxx, regr_syy(produccion, daily_features[179]) AS syy FROM t
  UNION ALL SELECT 'MeanMSLPLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[180]) AS n, regr_sxy(produccion, daily_features[180]) AS sxy, regr_sxx(produccion, daily_features[180]) AS sxx, regr_syy(produccion, daily_features[180]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[181]) AS n, regr_sxy(produccion, daily_features[181]) AS sxy, regr_sxx(produccion, daily_features[181]) AS sxx, regr_syy(produccion, daily_features[181]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[182]) AS n, regr_sxy(produccion, daily_features[182]) AS sxy, regr_sxx(produccion, daily_features[182]) AS sxx, regr_syy(produccion, daily_features[182]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[183]) AS n, regr_sxy(produccion, daily_features[183]) AS sxy, regr_sxx(produccion, daily_features[183]) AS sxx, regr_syy(produccion, daily_features[183]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[184]) AS n, regr_sxy(produccion, daily_features[184]) AS sxy, regr_sxx(produccion, daily_features[184]) AS sxx, regr_syy(produccion, daily_features[184]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[185]) AS n, regr_sxy(produccion, daily_features[185]) AS sxy, regr_sxx(produccion, daily_features[185]) AS sxx, regr_syy(produccion, daily_features[185]) AS syy FROM t
  UNION ALL SELECT 'MeanRelativeHumidityLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[186]) AS n, regr_sxy(produccion, daily_features[186]) AS sxy, regr_sxx(produccion, daily_features[186]) AS sxx, regr_syy(produccion, daily_features[186]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[187]) AS n, regr_sxy(produccion, daily_features[187]) AS sxy, regr_sxx(produccion, daily_features[187]) AS sxx, regr_syy(produccion, daily_features[187]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[188]) AS n, regr_sxy(produccion, daily_features[188]) AS sxy, regr_sxx(produccion, daily_features[188]) AS sxx, regr_syy(produccion, daily_features[188]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[189]) AS n, regr_sxy(produccion, daily_features[189]) AS sxy, regr_sxx(produccion, daily_features[189]) AS sxx, regr_syy(produccion, daily_features[189]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[190]) AS n, regr_sxy(produccion, daily_features[190]) AS sxy, regr_sxx(produccion, daily_features[190]) AS sxx, regr_syy(produccion, daily_features[190]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[191]) AS n, regr_sxy(produccion, daily_features[191]) AS sxy, regr_sxx(produccion, daily_features[191]) AS sxx, regr_syy(produccion, daily_features[191]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[192]) AS n, regr_sxy(produccion, daily_features[192]) AS sxy, regr_sxx(produccion, daily_features[192]) AS sxx, regr_syy(produccion, daily_features[192]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[193]) AS n, regr_sxy(produccion, daily_features[193]) AS sxy, regr_sxx(produccion, daily_features[193]) AS sxx, regr_syy(produccion, daily_features[193]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[194]) AS n, regr_sxy(produccion, daily_features[194]) AS sxy, regr_sxx(produccion, daily_features[194]) AS sxx, regr_syy(produccion, daily_features[194]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[195]) AS n, regr_sxy(produccion, daily_features[195]) AS sxy, regr_sxx(produccion, daily_features[195]) AS sxx, regr_syy(produccion, daily_features[195]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[196]) AS n, regr_sxy(produccion, daily_features[196]) AS sxy, regr_sxx(produccion, daily_features[196]) AS sxx, regr_syy(produccion, daily_features[196]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[197]) AS n, regr_sxy(produccion, daily_features[197]) AS sxy, regr_sxx(produccion, daily_features[197]) AS sxx, regr_syy(produccion, daily_features[197]) AS syy FROM t
  UNION ALL SELECT 'MeanVisibilityLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[198]) AS n, regr_sxy(produccion, daily_features[198]) AS sxy, regr_sxx(produccion, daily_features[198]) AS sxx, regr_syy(produccion, daily_features[198]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMinMonth1' AS feature, regr_count(produccion, daily_features[199]) AS n, regr_sxy(produccion, daily_features[199]) AS sxy, regr_sxx(produccion, daily_features[199]) AS sxx, regr_syy(produccion, daily_features[199]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMinMonth2' AS feature, regr_count(produccion, daily_features[200]) AS n, regr_sxy(produccion, daily_features[200]) AS sxy, regr_sxx(produccion, daily_features[200]) AS sxx, regr_syy(produccion, daily_features[200]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMinMonth3' AS feature, regr_count(produccion, daily_features[201]) AS n, regr_sxy(produccion, daily_features[201]) AS sxy, regr_sxx(produccion, daily_features[201]) AS sxx, regr_syy(produccion, daily_features[201]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMinMonth4' AS feature, regr_count(produccion, daily_features[202]) AS n, regr_sxy(produccion, daily_features[202]) AS sxy, regr_sxx(produccion, daily_features[202]) AS sxx, regr_syy(produccion, daily_features[202]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMinMonth5' AS feature, regr_count(produccion, daily_features[203]) AS n, regr_sxy(produccion, daily_features[203]) AS sxy, regr_sxx(produccion, daily_features[203]) AS sxx, regr_syy(produccion, daily_features[203]) AS syy FROM t
  UNION ALL SELECT 'MeanWindSpeedLocalDayMinMonth6' AS feature, regr_count(produccion, daily_features[204]) AS n, regr_sxy(produccion, daily_features[204]) AS sxy, regr_sxx(produccion, daily_features[204]) AS sxx, regr_syy(produccion, daily_features[204]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalAfternoonAvgMonth1' AS feature, regr_count(produccion, daily_features[205]) AS n, regr_sxy(produccion, daily_features[205]) AS sxy, regr_sxx(produccion, daily_features[205]) AS sxx, regr_syy(produccion, daily_features[205]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalAfternoonAvgMonth2' AS feature, regr_count(produccion, daily_features[206]) AS n, regr_sxy(produccion, daily_features[206]) AS sxy, regr_sxx(produccion, daily_features[206]) AS sxx, regr_syy(produccion, daily_features[206]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalAfternoonAvgMonth3' AS feature, regr_count(produccion, daily_features[207]) AS n, regr_sxy(produccion, daily_features[207]) AS sxy, regr_sxx(produccion, daily_features[207]) AS sxx, regr_syy(produccion, daily_features[207]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalAfternoonAvgMonth4' AS feature, regr_count(produccion, daily_features[208]) AS n, regr_sxy(produccion, daily_features[208]) AS sxy, regr_sxx(produccion, daily_features[208]) AS sxx, regr_syy(produccion, daily_features[208]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalAfternoonAvgMonth5' AS feature, regr_count(produccion, daily_features[209]) AS n, regr_sxy(produccion, daily_features[209]) AS sxy, regr_sxx(produccion, daily_features[209]) AS sxx, regr_syy(produccion, daily_features[209]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalAfternoonAvgMonth6' AS feature, regr_count(produccion, daily_features[210]) AS n, regr_sxy(produccion, daily_features[210]) AS sxy, regr_sxx(produccion, daily_features[210]) AS sxx, regr_syy(produccion, daily_features[210]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalOvernightAvgMonth1' AS feature, regr_count(produccion, daily_features[211]) AS n, regr_sxy(produccion, daily_features[211]) AS sxy, regr_sxx(produccion, daily_features[211]) AS sxx, regr_syy(produccion, daily_features[211]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalOvernightAvgMonth2' AS feature, regr_count(produccion, daily_features[212]) AS n, regr_sxy(produccion, daily_features[212]) AS sxy, regr_sxx(produccion, daily_features[212]) AS sxx, regr_syy(produccion, daily_features[212]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalOvernightAvgMonth3' AS feature, regr_count(produccion, daily_features[213]) AS n, regr_sxy(produccion, daily_features[213]) AS sxy, regr_sxx(produccion, daily_features[213]) AS sxx, regr_syy(produccion, daily_features[213]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalOvernightAvgMonth4' AS feature, regr_count(produccion, daily_features[214]) AS n, regr_sxy(produccion, daily_features[214]) AS sxy, regr_sxx(produccion, daily_features[214]) AS sxx, regr_syy(produccion, daily_features[214]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalOvernightAvgMonth5' AS feature, regr_count(produccion, daily_features[215]) AS n, regr_sxy(produccion, daily_features[215]) AS sxy, regr_sxx(produccion, daily_features[215]) AS sxx, regr_syy(produccion, daily_features[215]) AS syy FROM t
  UNION ALL SELECT 'MeanTemperatureLocalOvernightAvgMonth6' AS feature, regr_count(produccion, daily_features[216]) AS n, regr_sxy(produccion, daily_features[216]) AS sxy, regr_sxx(produccion, daily_features[216]) AS sxx, regr_syy(produccion, daily_features[216]) AS syy FROM t
  UNION ALL SELECT 'SumTotalPrecipAmountLocalDayMonth1' AS feature, regr_count(produccion, daily_features[217]) AS n, regr_sxy(produccion, daily_features[217]) AS sxy, regr_sxx(produccion, daily_features[217]) AS sxx, regr_syy(produccion, daily_features[217]) AS syy FROM t
  UNION ALL SELECT 'SumTotalPrecipAmountLocalDayMonth2' AS feature, regr_count(produccion, daily_features[218]) AS n, regr_sxy(produccion, daily_features[218]) AS sxy, regr_sxx(produccion, daily_features[218]) AS sxx, regr_syy(produccion, daily_features[218]) AS syy FROM t
  UNION ALL SELECT 'SumTotalPrecipAmountLocalDayMonth3' AS feature, regr_count(produccion, daily_features[219]) AS n, regr_sxy(produccion, daily_features[219]) AS sxy, regr_sxx(produccion, daily_features[219]) AS sxx, regr_syy(produccion, daily_features[219]) AS syy FROM t
  UNION ALL SELECT 'SumTotalPrecipAmountLocalDayMonth4' AS feature, regr_count(produccion, daily_features[220]) AS n, regr_sxy(produccion, daily_features[220]) AS sxy, regr_sxx(produccion, daily_features[220]) AS sxx, regr_syy(produccion, daily_features[220]) AS syy FROM t
  UNION ALL SELECT 'SumTotalPrecipAmountLocalDayMonth5' AS feature, regr_count(produccion, daily_features[221]) AS n, regr_sxy(produccion, daily_features[221]) AS sxy, regr_sxx(produccion, daily_features[221]) AS sxx, regr_syy(produccion, daily_features[221]) AS syy FROM t
  UNION ALL SELECT 'SumTotalPrecipAmountLocalDayMonth6' AS feature, regr_count(produccion, daily_features[222]) AS n, regr_sxy(produccion, daily_features[222]) AS sxy, regr_sxx(produccion, daily_features[222]) AS sxx, regr_syy(produccion, daily_features[222]) AS syy FROM t
  UNION ALL SELECT 'SumTotalSnowAmountLocalDayMonth1' AS feature, regr_count(produccion, daily_features[223]) AS n, regr_sxy(produccion, daily_features[223]) AS sxy, regr_sxx(produccion, daily_features[223]) AS sxx, regr_syy(produccion, daily_features[223]) AS syy FROM t
  UNION ALL SELECT 'SumTotalSnowAmountLocalDayMonth2' AS feature, regr_count(produccion, daily_features[224]) AS n, regr_sxy(produccion, daily_features[224]) AS sxy, regr_sxx(produccion, daily_features[224]) AS sxx, regr_syy(produccion, daily_features[224]) AS syy FROM t
  UNION ALL SELECT 'SumTotalSnowAmountLocalDayMonth3' AS feature, regr_count(produccion, daily_features[225]) AS n, regr_sxy(produccion, daily_features[225]) AS sxy, regr_sxx(produccion, daily_features[225]) AS sxx, regr_syy(produccion, daily_features[225]) AS syy FROM t
  UNION ALL SELECT 'SumTotalSnowAmountLocalDayMonth4' AS feature, regr_count(produccion, daily_features[226]) AS n, regr_sxy(produccion, daily_features[226]) AS sxy, regr_sxx(produccion, daily_features[226]) AS sxx, regr_syy(produccion, daily_features[226]) AS syy FROM t
  UNION ALL SELECT 'SumTotalSnowAmountLocalDayMonth5' AS feature, regr_count(produccion, daily_features[227]) AS n, regr_sxy(produccion, daily_features[227]) AS sxy, regr_sxx(produccion, daily_features[227]) AS sxx, regr_syy(produccion, daily_features[227]) AS syy FROM t
  UNION ALL SELECT 'SumTotalSnowAmountLocalDayMonth6' AS feature, regr_count(produccion, daily_features[228]) AS n, regr_sxy(produccion, daily_features[228]) AS sxy, regr_sxx(produccion, daily_features[228]) AS sxx, regr_syy(produccion, daily_features[228]) AS syy FROM t
  UNION ALL SELECT 'MeanPrecip' AS feature, regr_count(produccion, daily_features[229]) AS n, regr_sxy(produccion, daily_features[229]) AS sxy, regr_sxx(produccion, daily_features[229]) AS sxx, regr_syy(produccion, daily_features[229]) AS syy FROM t
  UNION ALL SELECT 'TotalPrecip' AS feature, regr_count(produccion, daily_features[230]) AS n, regr_sxy(produccion, daily_features[230]) AS sxy, regr_sxx(produccion, daily_features[230]) AS sxx, regr_syy(produccion, daily_features[230]) AS syy FROM t
  UNION ALL SELECT 'StdlPrecip' AS feature, regr_count(produccion, daily_features[231]) AS n, regr_sxy(produccion, daily_features[231]) AS sxy, regr_sxx(produccion, daily_features[231]) AS sxx, regr_syy(produccion, daily_features[231]) AS syy FROM t
  UNION ALL SELECT 'MeanSnow' AS feature, regr_count(produccion, daily_features[232]) AS n, regr_sxy(produccion, daily_features[232]) AS sxy, regr_sxx(produccion, daily_features[232]) AS sxx, regr_syy(produccion, daily_features[232]) AS syy FROM t
  UNION ALL SELECT 'TotalSnow' AS feature, regr_count(produccion, daily_features[233]) AS n, regr_sxy(produccion, daily_features[233]) AS sxy, regr_sxx(produccion, daily_features[233]) AS sxx, regr_syy(produccion, daily_features[233]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_daytime_month_1' AS feature, regr_count(produccion, hourly_features[1]) AS n, regr_sxy(produccion, hourly_features[1]) AS sxy, regr_sxx(produccion, hourly_features[1]) AS sxx, regr_syy(produccion, hourly_features[1]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_daytime_month_2' AS feature, regr_count(produccion, hourly_features[2]) AS n, regr_sxy(produccion, hourly_features[2]) AS sxy, regr_sxx(produccion, hourly_features[2]) AS sxx, regr_syy(produccion, hourly_features[2]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_daytime_month_3' AS feature, regr_count(produccion, hourly_features[3]) AS n, regr_sxy(produccion, hourly_features[3]) AS sxy, regr_sxx(produccion, hourly_features[3]) AS sxx, regr_syy(produccion, hourly_features[3]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_daytime_month_4' AS feature, regr_count(produccion, hourly_features[4]) AS n, regr_sxy(produccion, hourly_features[4]) AS sxy, regr_sxx(produccion, hourly_features[4]) AS sxx, regr_syy(produccion, hourly_features[4]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_daytime_month_5' AS feature, regr_count(produccion, hourly_features[5]) AS n, regr_sxy(produccion, hourly_features[5]) AS sxy, regr_sxx(produccion, hourly_features[5]) AS sxx, regr_syy(produccion, hourly_features[5]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_daytime_month_6' AS feature, regr_count(produccion, hourly_features[6]) AS n, regr_sxy(produccion, hourly_features[6]) AS sxy, regr_sxx(produccion, hourly_features[6]) AS sxx, regr_syy(produccion, hourly_features[6]) AS syy FROM t
  UNION ALL SELECT 'temp_max_daytime_month_1' AS feature, regr_count(produccion, hourly_features[7]) AS n, regr_sxy(produccion, hourly_features[7]) AS sxy, regr_sxx(produccion, hourly_features[7]) AS sxx, regr_syy(produccion, hourly_features[7]) AS syy FROM t
  UNION ALL SELECT 'temp_max_daytime_month_2' AS feature, regr_count(produccion, hourly_features[8]) AS n, regr_sxy(produccion, hourly_features[8]) AS sxy, regr_sxx(produccion, hourly_features[8]) AS sxx, regr_syy(produccion, hourly_features[8]) AS syy FROM t
  UNION ALL SELECT 'temp_max_daytime_month_3' AS feature, regr_count(produccion, hourly_features[9]) AS n, regr_sxy(produccion, hourly_features[9]) AS sxy, regr_sxx(produccion, hourly_features[9]) AS sxx, regr_syy(produccion, hourly_features[9]) AS syy FROM t
  UNION ALL SELECT 'temp_max_daytime_month_4' AS feature, regr_count(produccion, hourly_features[10]) AS n, regr_sxy(produccion, hourly_features[10]) AS sxy, regr_sxx(produccion, hourly_features[10]) AS sxx, regr_syy(produccion, hourly_features[10]) AS syy FROM t
  UNION ALL SELECT 'temp_max_daytime_month_5' AS feature, regr_count(produccion, hourly_features[11]) AS n, regr_sxy(produccion, hourly_features[11]) AS sxy, regr_sxx(produccion, hourly_features[11]) AS sxx, regr_syy(produccion, hourly_features[11]) AS syy FROM t
  UNION ALL SELECT 'temp_max_daytime_month_6' AS feature, regr_count(produccion, hourly_features[12]) AS n, regr_sxy(produccion, hourly_features[12]) AS sxy, regr_sxx(produccion, hourly_features[12]) AS sxx, regr_syy(produccion, hourly_features[12]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_nighttime_month_1' AS feature, regr_count(produccion, hourly_features[13]) AS n, regr_sxy(produccion, hourly_features[13]) AS sxy, regr_sxx(produccion, hourly_features[13]) AS sxx, regr_syy(produccion, hourly_features[13]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_nighttime_month_2' AS feature, regr_count(produccion, hourly_features[14]) AS n, regr_sxy(produccion, hourly_features[14]) AS sxy, regr_sxx(produccion, hourly_features[14]) AS sxx, regr_syy(produccion, hourly_features[14]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_nighttime_month_3' AS feature, regr_count(produccion, hourly_features[15]) AS n, regr_sxy(produccion, hourly_features[15]) AS sxy, regr_sxx(produccion, hourly_features[15]) AS sxx, regr_syy(produccion, hourly_features[15]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_nighttime_month_4' AS feature, regr_count(produccion, hourly_features[16]) AS n, regr_sxy(produccion, hourly_features[16]) AS sxy, regr_sxx(produccion, hourly_features[16]) AS sxx, regr_syy(produccion, hourly_features[16]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_nighttime_month_5' AS feature, regr_count(produccion, hourly_features[17]) AS n, regr_sxy(produccion, hourly_features[17]) AS sxy, regr_sxx(produccion, hourly_features[17]) AS sxx, regr_syy(produccion, hourly_features[17]) AS syy FROM t
  UNION ALL SELECT 'temp_avg_nighttime_month_6' AS feature, regr_count(produccion, hourly_features[18]) AS n, regr_sxy(produccion, hourly_features[18]) AS sxy, regr_sxx(produccion, hourly_features[18]) AS sxx, regr_syy(produccion, hourly_features[18]) AS syy FROM t
  UNION ALL SELECT 'temp_min_nighttime_month_1' AS feature, regr_count(produccion, hourly_features[19]) AS n, regr_sxy(produccion, hourly_features[19]) AS sxy, regr_sxx(produccion, hourly_features[19]) AS sxx, regr_syy(produccion, hourly_features[19]) AS syy FROM t
  UNION ALL SELECT 'temp_min_nighttime_month_2' AS feature, regr_count(produccion, hourly_features[20]) AS n, regr_sxy(produccion, hourly_features[20]) AS sxy, regr_sxx(produccion, hourly_features[20]) AS sxx, regr_syy(produccion, hourly_features[20]) AS syy FROM t
  UNION ALL SELECT 'temp_min_nighttime_month_3' AS feature, regr_count(produccion, hourly_features[21]) AS n, regr_sxy(produccion, hourly_features[21]) AS sxy, regr_sxx(produccion, hourly_features[21]) AS sxx, regr_syy(produccion, hourly_features[21]) AS syy FROM t
  UNION ALL SELECT 'temp_min_nighttime_month_4' AS feature, regr_count(produccion, hourly_features[22]) AS n, regr_sxy(produccion, hourly_features[22]) AS sxy, regr_sxx(produccion, hourly_features[22]) AS sxx, regr_syy(produccion, hourly_features[22]) AS syy FROM t
  UNION ALL SELECT 'temp_min_nighttime_month_5' AS feature, regr_count(produccion, hourly_features[23]) AS n, regr_sxy(produccion, hourly_features[23]) AS sxy, regr_sxx(produccion, hourly_features[23]) AS sxx, regr_syy(produccion, hourly_features[23]) AS syy FROM t
  UNION ALL SELECT 'temp_min_nighttime_month_6' AS feature, regr_count(produccion, hourly_features[24]) AS n, regr_sxy(produccion, hourly_features[24]) AS sxy, regr_sxx(produccion, hourly_features[24]) AS sxx, regr_syy(produccion, hourly_features[24]) AS syy FROM t
  UNION ALL SELECT 'MeanLightHours_month_1' AS feature, regr_count(produccion, hourly_features[25]) AS n, regr_sxy(produccion, hourly_features[25]) AS sxy, regr_sxx(produccion, hourly_features[25]) AS sxx, regr_syy(produccion, hourly_features[25]) AS syy FROM t
  UNION ALL SELECT 'MeanLightHours_month_2' AS feature, regr_count(produccion, hourly_features[26]) AS n, regr_sxy(produccion, hourly_features[26]) AS sxy, regr_sxx(produccion, hourly_features[26]) AS sxx, regr_syy(produccion, hourly_features[26]) AS syy FROM t
  UNION ALL SELECT 'MeanLightHours_month_3' AS feature, regr_count(produccion, hourly_features[27]) AS n, regr_sxy(produccion, hourly_features[27]) AS sxy, regr_sxx(produccion, hourly_features[27]) AS sxx, regr_syy(produccion, hourly_features[27]) AS syy FROM t
  UNION ALL SELECT 'MeanLightHours_month_4' AS feature, regr_count(produccion, hourly_features[28]) AS n, regr_sxy(produccion, hourly_features[28]) AS sxy, regr_sxx(produccion, hourly_features[28]) AS sxx, regr_syy(produccion, hourly_features[28]) AS syy FROM t
  UNION ALL SELECT 'MeanLightHours_month_5' AS feature, regr_count(produccion, hourly_features[29]) AS n, regr_sxy(produccion, hourly_features[29]) AS sxy, regr_sxx(produccion, hourly_features[29]) AS sxx, regr_syy(produccion, hourly_features[29]) AS syy FROM t
  UNION ALL SELECT 'MeanLightHours_month_6' AS feature, regr_count(produccion, hourly_features[30]) AS n, regr_sxy(produccion, hourly_features[30]) AS sxy, regr_sxx(produccion, hourly_features[30]) AS sxx, regr_syy(produccion, hourly_features[30]) AS syy FROM t
),
c AS (SELECT feature, n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr FROM s)
SELECT feature, n, corr, abs(corr) AS abs_corr,
  CAST(row_number() OVER (ORDER BY round(abs(corr), 12) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c
