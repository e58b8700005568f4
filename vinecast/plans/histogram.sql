-- Ten equal-width bins of harvest; the last bin is closed.
WITH v AS (SELECT produccion AS v FROM harvest WHERE produccion IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS BIGINT) + 1, 10) END AS bin
      FROM v CROSS JOIN s),
g AS (SELECT unnest(range(1, 11)) AS bin)
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 10 AS lower, CASE WHEN g.bin = 10 THEN hi ELSE lo + g.bin * (hi - lo) / 10 END AS upper,
  (SELECT count(*) FROM b WHERE b.bin = g.bin) AS rows
FROM g CROSS JOIN s
