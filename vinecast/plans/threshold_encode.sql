-- Variety flag: 1 when the variety's mean harvest is at least the overall mean.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
o AS (SELECT avg(produccion) AS o FROM fit),
s AS (SELECT variedad AS k, avg(produccion) AS s FROM fit GROUP BY 1)
SELECT clean.*, CASE WHEN s.s >= o.o THEN 1 ELSE 0 END AS variedad_code
FROM clean LEFT JOIN s ON s.k = clean.variedad CROSS JOIN o
