-- Quartiles, whiskers and outlier count of harvest per variety.
WITH r AS (SELECT variedad, produccion AS v FROM harvest WHERE produccion IS NOT NULL),
q AS (SELECT variedad, count(*) AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM r GROUP BY variedad),
w AS (SELECT r.variedad, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM r JOIN q USING (variedad) GROUP BY r.variedad),
o AS (SELECT r.variedad, count(*) FILTER (WHERE v < whisker_low OR v > whisker_high) AS outliers FROM r JOIN w USING (variedad) GROUP BY r.variedad)
SELECT variedad, rows, q1, median, q3, q3 - q1 AS iqr, whisker_low, whisker_high, outliers
FROM q JOIN w USING (variedad) JOIN o USING (variedad)
