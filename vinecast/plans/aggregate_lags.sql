-- Farm-variety and farm harvest totals of the one and two previous seasons present.
WITH clean AS ({{clean_harvest}}),
fv AS (SELECT id_finca, variedad, campana, coalesce(sum(produccion), 0) AS t FROM clean GROUP BY ALL),
lfv AS (SELECT id_finca, variedad, campana,
          coalesce(lag(t, 1) OVER (PARTITION BY id_finca, variedad ORDER BY campana), -1) AS prod_var_shift_1,
          coalesce(lag(t, 2) OVER (PARTITION BY id_finca, variedad ORDER BY campana), -1) AS prod_var_shift_2 FROM fv),
f AS (SELECT id_finca, campana, coalesce(sum(produccion), 0) AS t FROM clean GROUP BY ALL),
lf AS (SELECT id_finca, campana,
         coalesce(lag(t, 1) OVER (PARTITION BY id_finca ORDER BY campana), -1) AS prod_finca_shift_1,
         coalesce(lag(t, 2) OVER (PARTITION BY id_finca ORDER BY campana), -1) AS prod_finca_shift_2 FROM f)
SELECT clean.*, lfv.prod_var_shift_1, lfv.prod_var_shift_2, lf.prod_finca_shift_1, lf.prod_finca_shift_2
FROM clean JOIN lfv USING (id_finca, variedad, campana) JOIN lf USING (id_finca, campana)
