-- Area and altitude centred and divided by the population deviation of the fit rows.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
s AS (SELECT avg(superficie) AS ms, stddev_pop(superficie) AS ss, avg(altitud) AS ma, stddev_pop(altitud) AS sa FROM fit)
SELECT clean.*,
  CASE WHEN ss > 0 THEN (superficie - ms) / ss ELSE superficie - ms END AS superficie_z,
  CASE WHEN sa > 0 THEN (altitud - ma) / sa ELSE altitud - ma END AS altitud_z
FROM clean CROSS JOIN s
