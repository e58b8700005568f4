-- Per farm: rows and sample deviation of harvest.
SELECT id_finca, count(*) AS rows, stddev_samp(produccion) AS produccion_std FROM harvest GROUP BY id_finca
