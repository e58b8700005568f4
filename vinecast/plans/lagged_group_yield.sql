-- Previous observed season's mean and deviation of positive yield per variety and mode.
WITH clean AS ({{clean_harvest}}),
y AS (SELECT campana, variedad, modo, produccion / NULLIF(superficie, 0) AS y FROM clean),
g AS (SELECT campana, variedad, modo, avg(y) AS m, coalesce(stddev_samp(y), 0) AS s FROM y WHERE y > 0 GROUP BY ALL),
l AS (SELECT campana, variedad, modo,
        coalesce(lag(m) OVER (PARTITION BY variedad, modo ORDER BY campana), -1) AS prod_he_var_modo_mean_shift_1,
        coalesce(lag(s) OVER (PARTITION BY variedad, modo ORDER BY campana), -1) AS prod_he_var_modo_std_shift_1
      FROM g)
SELECT clean.*, l.prod_he_var_modo_mean_shift_1, l.prod_he_var_modo_std_shift_1
FROM clean JOIN l USING (campana, variedad, modo)
