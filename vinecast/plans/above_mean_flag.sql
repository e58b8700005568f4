-- Variety flag: 1 when its mean harvest outside the test season is strictly above the overall mean.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana <> 21),
o AS (SELECT avg(produccion) AS o FROM fit),
s AS (SELECT variedad AS k, avg(produccion) AS m FROM fit GROUP BY 1)
SELECT clean.*, CASE WHEN s.m > o.o THEN 1 ELSE 0 END AS variedad_above_mean
FROM clean LEFT JOIN s ON s.k = clean.variedad CROSS JOIN o
