-- Zone code 0-3: number of quartile cuts of the zone mean harvests at or below the zone's mean.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
m AS (SELECT id_zona AS k, avg(produccion) AS m FROM fit WHERE id_zona IS NOT NULL GROUP BY 1),
c AS (SELECT quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.5) AS q2, quantile_cont(m, 0.75) AS q3,
             avg(m) AS unseen FROM m)
SELECT clean.*, coalesce(CAST((m.m >= q1)::INT + (m.m >= q2)::INT + (m.m >= q3)::INT AS DOUBLE), c.unseen) AS id_zona_code
FROM clean LEFT JOIN m ON m.k = clean.id_zona CROSS JOIN c
