-- Sorted distinct fitted varieties numbered from 1 and written in binary with a fixed width.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
o AS (SELECT k, row_number() OVER (ORDER BY k) AS o
      FROM (SELECT DISTINCT variedad AS k FROM fit WHERE variedad IS NOT NULL)),
w AS (SELECT CAST(floor(log2(count(*))) + 1 AS INTEGER) AS w FROM o)
SELECT clean.*, CAST(coalesce(o.o, 0) AS INTEGER) AS variedad_ordinal,
  list_transform(range(w.w), lambda i: CAST((coalesce(o.o, 0) >> (w.w - 1 - i)) & 1 AS INTEGER)) AS variedad_digits
FROM clean LEFT JOIN o ON o.k = clean.variedad CROSS JOIN w
