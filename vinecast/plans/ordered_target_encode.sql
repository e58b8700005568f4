-- Farm value: (harvest sum + prior) / (count + 1); unseen farms get the prior.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
p AS (SELECT avg(produccion) AS prior FROM fit),
s AS (SELECT id_finca AS k, count(*) AS n, sum(produccion) AS s FROM fit GROUP BY 1)
SELECT clean.*, coalesce((s.s + p.prior) / (s.n + 1), p.prior) AS id_finca_cb
FROM clean LEFT JOIN s ON s.k = clean.id_finca CROSS JOIN p
