-- Altitude bin: number of inner equal-frequency edges at or below the value.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(altitud, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS e
      FROM fit WHERE altitud IS NOT NULL)
SELECT clean.*, CASE WHEN clean.altitud IS NOT NULL
  THEN CAST(len(list_filter(e.e[2:len(e.e) - 1], lambda x: x <= clean.altitud)) AS INTEGER) END AS altitud_bin
FROM clean CROSS JOIN e
