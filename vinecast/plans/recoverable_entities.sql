-- Farms with an unknown area somewhere, and those of them with a known area elsewhere.
WITH z AS (SELECT DISTINCT id_finca FROM harvest WHERE superficie = 0 OR superficie IS NULL),
p AS (SELECT DISTINCT id_finca FROM harvest WHERE superficie > 0)
SELECT (SELECT count(*) FROM z) AS farms_zero_area, (SELECT count(*) FROM z JOIN p USING (id_finca)) AS farms_recoverable
