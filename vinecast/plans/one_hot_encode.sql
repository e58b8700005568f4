-- One indicator per sorted fitted variety; unseen varieties get all zeros.
WITH clean AS ({{clean_harvest}}),
fit AS (SELECT * FROM clean WHERE campana BETWEEN 14 AND 21 AND produccion IS NOT NULL),
o AS (SELECT k, row_number() OVER (ORDER BY k) AS o
      FROM (SELECT DISTINCT variedad AS k FROM fit WHERE variedad IS NOT NULL)),
n AS (SELECT count(*) AS n FROM o)
SELECT clean.*, list_transform(range(1, n.n + 1), lambda p: CASE WHEN p = o.o THEN 1 ELSE 0 END) AS variedad_onehot
FROM clean LEFT JOIN o ON o.k = clean.variedad CROSS JOIN n
