-- Variety median harvest shrunk toward the overall median: (n qc + qa) / (n + 1).
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
a AS (SELECT quantile_cont(produccion, 0.5) AS qa FROM fit),
s AS (SELECT variedad AS k, count(*) AS n, quantile_cont(produccion, 0.5) AS qc FROM fit GROUP BY 1)
SELECT clean.*, coalesce((s.n * s.qc + a.qa) / (s.n + 1), a.qa) AS variedad_qe
FROM clean LEFT JOIN s ON s.k = clean.variedad CROSS JOIN a
