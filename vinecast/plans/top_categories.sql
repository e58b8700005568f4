-- Rows of the ten most frequent varieties.
WITH top AS (SELECT variedad FROM harvest GROUP BY variedad ORDER BY count(*) DESC, variedad LIMIT 10)
SELECT * FROM harvest WHERE variedad IN (SELECT variedad FROM top)
