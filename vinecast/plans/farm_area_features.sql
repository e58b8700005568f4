-- Farm area per season, the farm's mean seasonal area, and varieties per farm-season.
WITH clean AS ({{clean_harvest}}),
fs AS (SELECT id_finca, campana, coalesce(sum(superficie), 0) AS sup_tot_camp_finca,
         count(DISTINCT variedad) AS n_var_camp_finca FROM clean GROUP BY ALL),
f AS (SELECT id_finca, avg(sup_tot_camp_finca) AS superficie_total FROM fs GROUP BY ALL)
SELECT clean.*, fs.sup_tot_camp_finca, f.superficie_total, fs.n_var_camp_finca
FROM clean JOIN fs USING (id_finca, campana) JOIN f USING (id_finca)
