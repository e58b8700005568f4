-- Mean and deviation of positive yield over exactly the previous season, per variety and mode with and without zone, seasons 18-22.
WITH clean AS ({{clean_harvest}}),
y AS (SELECT campana, variedad, modo, id_zona, produccion / NULLIF(superficie, 0) AS y FROM clean),
p AS (SELECT * FROM y WHERE y > 0),
z AS (SELECT a.campana, a.variedad, a.modo, a.id_zona, avg(b.y) AS m,
        CASE WHEN count(b.y) = 1 THEN -1 ELSE stddev_samp(b.y) END AS s
      FROM (SELECT DISTINCT campana, variedad, modo, id_zona FROM clean) a
      JOIN p b ON b.variedad = a.variedad AND b.modo = a.modo AND b.id_zona = a.id_zona AND b.campana = a.campana - 1 GROUP BY ALL),
v AS (SELECT a.campana, a.variedad, a.modo, avg(b.y) AS m,
        CASE WHEN count(b.y) = 1 THEN -1 ELSE stddev_samp(b.y) END AS s
      FROM (SELECT DISTINCT campana, variedad, modo FROM clean) a
      JOIN p b ON b.variedad = a.variedad AND b.modo = a.modo AND b.campana = a.campana - 1 GROUP BY ALL)
SELECT clean.*,
  CASE WHEN clean.campana BETWEEN 18 AND 22 THEN z.m END AS prod_he_mean_year,
  CASE WHEN clean.campana BETWEEN 18 AND 22 THEN z.s END AS prod_he_std_year,
  CASE WHEN clean.campana BETWEEN 18 AND 22 THEN v.m END AS prod_he_var_mean_year,
  CASE WHEN clean.campana BETWEEN 18 AND 22 THEN v.s END AS prod_he_var_std_year
FROM clean
LEFT JOIN z ON z.campana = clean.campana AND z.variedad = clean.variedad AND z.modo = clean.modo AND z.id_zona = clean.id_zona
LEFT JOIN v ON v.campana = clean.campana AND v.variedad = clean.variedad AND v.modo = clean.modo
