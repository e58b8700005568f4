-- Altitude filled by station mean, then by the overall mean of the partly filled column.
WITH p AS ({{parsed_harvest}}),
s AS (SELECT * REPLACE (coalesce(altitud, avg(altitud) OVER (PARTITION BY id_estacion)) AS altitud) FROM p)
SELECT * REPLACE (coalesce(altitud, avg(altitud) OVER ()) AS altitud) FROM s
