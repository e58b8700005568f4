-- Variety fit-row count, with varieties under 20 rows sharing their pooled count.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
c AS (SELECT variedad AS k, count(*) AS n FROM fit WHERE variedad IS NOT NULL GROUP BY 1),
p AS (SELECT sum(n) FILTER (WHERE n < 20) AS pooled FROM c)
SELECT clean.*, coalesce(CASE WHEN c.n < 20 THEN p.pooled ELSE c.n END, 0) AS variedad_count
FROM clean LEFT JOIN c ON c.k = clean.variedad CROSS JOIN p
