-- Rows whose harvest lies within 1.5 interquartile ranges of the quartiles.
WITH q AS (SELECT quantile_cont(produccion, 0.25) AS q1, quantile_cont(produccion, 0.75) AS q3 FROM harvest)
SELECT h.* FROM harvest h CROSS JOIN q
WHERE h.produccion BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
