-- Sorted distinct fitted varieties numbered from 0; unseen -1.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
o AS (SELECT k, CAST(row_number() OVER (ORDER BY k) - 1 AS INTEGER) AS o
      FROM (SELECT DISTINCT variedad AS k FROM fit WHERE variedad IS NOT NULL))
SELECT clean.*, CAST(coalesce(o.o, -1) AS INTEGER) AS variedad_ord
FROM clean LEFT JOIN o ON o.k = clean.variedad
