-- Harvest with altitude parsed to a number and zero altitude made null; area as delivered.
SELECT campana, id_finca, id_zona, id_estacion,
  NULLIF(CASE WHEN altitud IS NOT NULL
          AND list_bool_and(list_transform(string_split(trim(altitud), '-'),
                lambda x: regexp_full_match(trim(x), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
         THEN list_avg(list_transform(string_split(trim(altitud), '-'), lambda x: TRY_CAST(trim(x) AS DOUBLE)))
    END, 0) AS altitud,
  variedad, modo, tipo, color, superficie, produccion
FROM harvest
