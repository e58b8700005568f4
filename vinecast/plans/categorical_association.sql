-- Chi-squared and squared Cramér's V per ordered pair of categorical columns, over
-- the full grid of row and column values (empty cells included); 2 x 2 tables
-- reduce each |o - e| by 0.5, not below 0.
WITH obs AS (
  SELECT 'id_zona' AS col_a, 'id_zona' AS col_b, x, y FROM (SELECT CAST(id_zona AS VARCHAR) AS x, CAST(id_zona AS VARCHAR) AS y FROM harvest WHERE id_zona IS NOT NULL AND id_zona IS NOT NULL)
  UNION ALL SELECT 'id_zona' AS col_a, 'id_estacion' AS col_b, x, y FROM (SELECT CAST(id_zona AS VARCHAR) AS x, CAST(id_estacion AS VARCHAR) AS y FROM harvest WHERE id_zona IS NOT NULL AND id_estacion IS NOT NULL)
  UNION ALL SELECT 'id_zona' AS col_a, 'variedad' AS col_b, x, y FROM (SELECT CAST(id_zona AS VARCHAR) AS x, CAST(variedad AS VARCHAR) AS y FROM harvest WHERE id_zona IS NOT NULL AND variedad IS NOT NULL)
  UNION ALL SELECT 'id_zona' AS col_a, 'modo' AS col_b, x, y FROM (SELECT CAST(id_zona AS VARCHAR) AS x, CAST(modo AS VARCHAR) AS y FROM harvest WHERE id_zona IS NOT NULL AND modo IS NOT NULL)
  UNION ALL SELECT 'id_zona' AS col_a, 'tipo' AS col_b, x, y FROM (SELECT CAST(id_zona AS VARCHAR) AS x, CAST(tipo AS VARCHAR) AS y FROM harvest WHERE id_zona IS NOT NULL AND tipo IS NOT NULL)
  UNION ALL SELECT 'id_zona' AS col_a, 'color' AS col_b, x, y FROM (SELECT CAST(id_zona AS VARCHAR) AS x, CAST(color AS VARCHAR) AS y FROM harvest WHERE id_zona IS NOT NULL AND color IS NOT NULL)
  UNION ALL SELECT 'id_estacion' AS col_a, 'id_zona' AS col_b, x, y FROM (SELECT CAST(id_estacion AS VARCHAR) AS x, CAST(id_zona AS VARCHAR) AS y FROM harvest WHERE id_estacion IS NOT NULL AND id_zona IS NOT NULL)
  UNION ALL SELECT 'id_estacion' AS col_a, 'id_estacion' AS col_b, x, y FROM (SELECT CAST(id_estacion AS VARCHAR) AS x, CAST(id_estacion AS VARCHAR) AS y FROM harvest WHERE id_estacion IS NOT NULL AND id_estacion IS NOT NULL)
  UNION ALL SELECT 'id_estacion' AS col_a, 'variedad' AS col_b, x, y FROM (SELECT CAST(id_estacion AS VARCHAR) AS x, CAST(variedad AS VARCHAR) AS y FROM harvest WHERE id_estacion IS NOT NULL AND variedad IS NOT NULL)
  UNION ALL SELECT 'id_estacion' AS col_a, 'modo' AS col_b, x, y FROM (SELECT CAST(id_estacion AS VARCHAR) AS x, CAST(modo AS VARCHAR) AS y FROM harvest WHERE id_estacion IS NOT NULL AND modo IS NOT NULL)
  UNION ALL SELECT 'id_estacion' AS col_a, 'tipo' AS col_b, x, y FROM (SELECT CAST(id_estacion AS VARCHAR) AS x, CAST(tipo AS VARCHAR) AS y FROM harvest WHERE id_estacion IS NOT NULL AND tipo IS NOT NULL)
  UNION ALL SELECT 'id_estacion' AS col_a, 'color' AS col_b, x, y FROM (SELECT CAST(id_estacion AS VARCHAR) AS x, CAST(color AS VARCHAR) AS y FROM harvest WHERE id_estacion IS NOT NULL AND color IS NOT NULL)
  UNION ALL SELECT 'variedad' AS col_a, 'id_zona' AS col_b, x, y FROM (SELECT CAST(variedad AS VARCHAR) AS x, CAST(id_zona AS VARCHAR) AS y FROM harvest WHERE variedad IS NOT NULL AND id_zona IS NOT NULL)
  UNION ALL SELECT 'variedad' AS col_a, 'id_estacion' AS col_b, x, y FROM (SELECT CAST(variedad AS VARCHAR) AS x, CAST(id_estacion AS VARCHAR) AS y FROM harvest WHERE variedad IS NOT NULL AND id_estacion IS NOT NULL)
  UNION ALL SELECT 'variedad' AS col_a, 'variedad' AS col_b, x, y FROM (SELECT CAST(variedad AS VARCHAR) AS x, CAST(variedad AS VARCHAR) AS y FROM harvest WHERE variedad IS NOT NULL AND variedad IS NOT NULL)
  UNION ALL SELECT 'variedad' AS col_a, 'modo' AS col_b, x, y FROM (SELECT CAST(variedad AS VARCHAR) AS x, CAST(modo AS VARCHAR) AS y FROM harvest WHERE variedad IS NOT NULL AND modo IS NOT NULL)
  UNION ALL SELECT 'variedad' AS col_a, 'tipo' AS col_b, x, y FROM (SELECT CAST(variedad AS VARCHAR) AS x, CAST(tipo AS VARCHAR) AS y FROM harvest WHERE variedad IS NOT NULL AND tipo IS NOT NULL)
  UNION ALL SELECT 'variedad' AS col_a, 'color' AS col_b, x, y FROM (SELECT CAST(variedad AS VARCHAR) AS x, CAST(color AS VARCHAR) AS y FROM harvest WHERE variedad IS NOT NULL AND color IS NOT NULL)
  UNION ALL SELECT 'modo' AS col_a, 'id_zona' AS col_b, x, y FROM (SELECT CAST(modo AS VARCHAR) AS x, CAST(id_zona AS VARCHAR) AS y FROM harvest WHERE modo IS NOT NULL AND id_zona IS NOT NULL)
  UNION ALL SELECT 'modo' AS col_a, 'id_estacion' AS col_b, x, y FROM (SELECT CAST(modo AS VARCHAR) AS x, CAST(id_estacion AS VARCHAR) AS y FROM harvest WHERE modo IS NOT NULL AND id_estacion IS NOT NULL)
  UNION ALL SELECT 'modo' AS col_a, 'variedad' AS col_b, x, y FROM (SELECT CAST(modo AS VARCHAR) AS x, CAST(variedad AS VARCHAR) AS y FROM harvest WHERE modo IS NOT NULL AND variedad IS NOT NULL)
  UNION ALL SELECT 'modo' AS col_a, 'modo' AS col_b, x, y FROM (SELECT CAST(modo AS VARCHAR) AS x, CAST(modo AS VARCHAR) AS y FROM harvest WHERE modo IS NOT NULL AND modo IS NOT NULL)
  UNION ALL SELECT 'modo' AS col_a, 'tipo' AS col_b, x, y FROM (SELECT CAST(modo AS VARCHAR) AS x, CAST(tipo AS VARCHAR) AS y FROM harvest WHERE modo IS NOT NULL AND tipo IS NOT NULL)
  UNION ALL SELECT 'modo' AS col_a, 'color' AS col_b, x, y FROM (SELECT CAST(modo AS VARCHAR) AS x, CAST(color AS VARCHAR) AS y FROM harvest WHERE modo IS NOT NULL AND color IS NOT NULL)
  UNION ALL SELECT 'tipo' AS col_a, 'id_zona' AS col_b, x, y FROM (SELECT CAST(tipo AS VARCHAR) AS x, CAST(id_zona AS VARCHAR) AS y FROM harvest WHERE tipo IS NOT NULL AND id_zona IS NOT NULL)
  UNION ALL SELECT 'tipo' AS col_a, 'id_estacion' AS col_b, x, y FROM (SELECT CAST(tipo AS VARCHAR) AS x, CAST(id_estacion AS VARCHAR) AS y FROM harvest WHERE tipo IS NOT NULL AND id_estacion IS NOT NULL)
  UNION ALL SELECT 'tipo' AS col_a, 'variedad' AS col_b, x, y FROM (SELECT CAST(tipo AS VARCHAR) AS x, CAST(variedad AS VARCHAR) AS y FROM harvest WHERE tipo IS NOT NULL AND variedad IS NOT NULL)
  UNION ALL SELECT 'tipo' AS col_a, 'modo' AS col_b, x, y FROM (SELECT CAST(tipo AS VARCHAR) AS x, CAST(modo AS VARCHAR) AS y FROM harvest WHERE tipo IS NOT NULL AND modo IS NOT NULL)
  UNION ALL SELECT 'tipo' AS col_a, 'tipo' AS col_b, x, y FROM (SELECT CAST(tipo AS VARCHAR) AS x, CAST(tipo AS VARCHAR) AS y FROM harvest WHERE tipo IS NOT NULL AND tipo IS NOT NULL)
  UNION ALL SELECT 'tipo' AS col_a, 'color' AS col_b, x, y FROM (SELECT CAST(tipo AS VARCHAR) AS x, CAST(color AS VARCHAR) AS y FROM harvest WHERE tipo IS NOT NULL AND color IS NOT NULL)
  UNION ALL SELECT 'color' AS col_a, 'id_zona' AS col_b, x, y FROM (SELECT CAST(color AS VARCHAR) AS x, CAST(id_zona AS VARCHAR) AS y FROM harvest WHERE color IS NOT NULL AND id_zona IS NOT NULL)
  UNION ALL SELECT 'color' AS col_a, 'id_estacion' AS col_b, x, y FROM (SELECT CAST(color AS VARCHAR) AS x, CAST(id_estacion AS VARCHAR) AS y FROM harvest WHERE color IS NOT NULL AND id_estacion IS NOT NULL)
  UNION ALL SELECT 'color' AS col_a, 'variedad' AS col_b, x, y FROM (SELECT CAST(color AS VARCHAR) AS x, CAST(variedad AS VARCHAR) AS y FROM harvest WHERE color IS NOT NULL AND variedad IS NOT NULL)
  UNION ALL SELECT 'color' AS col_a, 'modo' AS col_b, x, y FROM (SELECT CAST(color AS VARCHAR) AS x, CAST(modo AS VARCHAR) AS y FROM harvest WHERE color IS NOT NULL AND modo IS NOT NULL)
  UNION ALL SELECT 'color' AS col_a, 'tipo' AS col_b, x, y FROM (SELECT CAST(color AS VARCHAR) AS x, CAST(tipo AS VARCHAR) AS y FROM harvest WHERE color IS NOT NULL AND tipo IS NOT NULL)
  UNION ALL SELECT 'color' AS col_a, 'color' AS col_b, x, y FROM (SELECT CAST(color AS VARCHAR) AS x, CAST(color AS VARCHAR) AS y FROM harvest WHERE color IS NOT NULL AND color IS NOT NULL)
),
cells AS (SELECT col_a, col_b, x, y, count(*) AS o FROM obs GROUP BY ALL),
rm AS (SELECT col_a, col_b, x, sum(o) AS rt FROM cells GROUP BY ALL),
cm AS (SELECT col_a, col_b, y, sum(o) AS ct FROM cells GROUP BY ALL),
tot AS (SELECT col_a, col_b, sum(o) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS k FROM cells GROUP BY ALL),
grid AS (SELECT rm.col_a, rm.col_b, rm.x, cm.y, rm.rt, cm.ct FROM rm JOIN cm USING (col_a, col_b)),
chi AS (
  SELECT g.col_a, g.col_b, t.n, t.r, t.k,
    sum(CASE WHEN t.r = 2 AND t.k = 2
             THEN greatest(abs(coalesce(c.o, 0) - g.rt * g.ct / t.n) - 0.5, 0) ^ 2 / (g.rt * g.ct / t.n)
             ELSE (coalesce(c.o, 0) - g.rt * g.ct / t.n) ^ 2 / (g.rt * g.ct / t.n) END) AS chi2
  FROM grid g JOIN tot t USING (col_a, col_b)
  LEFT JOIN cells c ON c.col_a = g.col_a AND c.col_b = g.col_b AND c.x = g.x AND c.y = g.y
  GROUP BY g.col_a, g.col_b, t.n, t.r, t.k)
SELECT col_a, col_b, n, chi2,
  CASE WHEN least(r, k) > 1 THEN round(chi2 / (n * (least(r, k) - 1)), 2) END AS v_squared,
  CASE WHEN least(r, k) > 1 THEN round(sqrt(chi2 / (n * (least(r, k) - 1))), 2) END AS v
FROM chi
