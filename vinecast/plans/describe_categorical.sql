-- Summary of the text column: count, distinct values, most frequent value and its count.
WITH v AS (SELECT altitud AS value, count(*) AS n FROM harvest WHERE altitud IS NOT NULL GROUP BY altitud)
SELECT 'altitud' AS column_name, sum(n) AS count, count(*) AS unique_values,
  arg_min(value, (-n, value)) AS top, max(n) AS freq FROM v
