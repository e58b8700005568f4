-- Cleaned harvest panel: altitude text parsed to the mean of its parts, zero
-- altitude and area made null, altitude filled by station mean, area filled by
-- five group levels in sequence.
WITH parsed AS (
  SELECT campana, id_finca, id_zona, id_estacion,
    CASE WHEN altitud IS NOT NULL
          AND list_bool_and(list_transform(string_split(trim(altitud), '-'),
                lambda x: regexp_full_match(trim(x), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
         THEN list_avg(list_transform(string_split(trim(altitud), '-'), lambda x: TRY_CAST(trim(x) AS DOUBLE)))
    END AS altitud,
    variedad, modo, tipo, color, superficie, produccion
  FROM harvest
), nulled AS (
  SELECT * REPLACE (NULLIF(altitud, 0) AS altitud, NULLIF(superficie, 0) AS superficie) FROM parsed
), alt AS (
  SELECT * REPLACE (coalesce(altitud, avg(altitud) OVER (PARTITION BY id_estacion)) AS altitud) FROM nulled
), s1 AS (
  SELECT * REPLACE (coalesce(superficie, avg(superficie) OVER (PARTITION BY id_finca, variedad, modo)) AS superficie) FROM alt
), s2 AS (
  SELECT * REPLACE (coalesce(superficie, avg(superficie) OVER (PARTITION BY id_zona, variedad, modo)) AS superficie) FROM s1
), s3 AS (
  SELECT * REPLACE (coalesce(superficie, avg(superficie) OVER (PARTITION BY id_estacion, variedad, modo)) AS superficie) FROM s2
), s4 AS (
  SELECT * REPLACE (coalesce(superficie, avg(superficie) OVER (PARTITION BY variedad, modo)) AS superficie) FROM s3
)
SELECT campana, id_finca, id_zona, id_estacion, altitud, variedad, modo, tipo, color,
       coalesce(superficie, avg(superficie) OVER (PARTITION BY variedad)) AS superficie, produccion
FROM s4
