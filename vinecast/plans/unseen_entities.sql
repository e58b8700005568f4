-- Farms of season 22 with no row in seasons 14-21.
SELECT DISTINCT id_finca FROM harvest WHERE campana = 22
EXCEPT SELECT id_finca FROM harvest WHERE campana BETWEEN 14 AND 21
