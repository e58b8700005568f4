-- Distribution of distinct children per parent for the farm, zone and station hierarchy.
WITH c AS (
  SELECT 'id_finca' AS parent, 'id_zona' AS child, count(DISTINCT id_zona) AS n FROM harvest GROUP BY id_finca
  UNION ALL SELECT 'id_zona', 'id_estacion', count(DISTINCT id_estacion) FROM harvest GROUP BY id_zona
  UNION ALL SELECT 'id_finca', 'id_estacion', count(DISTINCT id_estacion) FROM harvest GROUP BY id_finca)
SELECT parent, child, n AS n_children, count(*) AS parents, max(n) OVER (PARTITION BY parent, child) AS max_children
FROM c GROUP BY parent, child, n
