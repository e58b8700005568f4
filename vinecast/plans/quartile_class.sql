-- Variety class 0-3 by the quartiles of variety mean harvests outside the test season.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana <> 21),
s AS (SELECT variedad AS k, avg(produccion) AS m FROM fit WHERE variedad IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.5) AS q2, quantile_cont(m, 0.75) AS q3 FROM s)
SELECT clean.*, CAST(CASE WHEN s.k IS NULL THEN NULL WHEN s.m IS NULL THEN 3 WHEN s.m < q1 THEN 0
  WHEN s.m < q2 THEN 1 WHEN s.m < q3 THEN 2 ELSE 3 END AS INTEGER) AS variedad_percentiles
FROM clean LEFT JOIN s ON s.k = clean.variedad CROSS JOIN q
