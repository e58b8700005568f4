-- Farms of season 22 that also have a row in seasons 14-21.
SELECT DISTINCT id_finca FROM harvest WHERE campana = 22
INTERSECT SELECT id_finca FROM harvest WHERE campana BETWEEN 14 AND 21
