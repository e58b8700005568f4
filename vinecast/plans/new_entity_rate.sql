-- Per season, rows whose farm-variety-mode-type key has no earlier season.
WITH f AS (SELECT id_finca, variedad, modo, tipo, min(campana) AS first FROM harvest GROUP BY ALL)
SELECT h.campana, count(*) AS rows, count(*) FILTER (WHERE h.campana = f.first) AS new_rows,
  100.0 * count(*) FILTER (WHERE h.campana = f.first) / count(*) AS new_pct
FROM harvest h JOIN f USING (id_finca, variedad, modo, tipo) GROUP BY h.campana
