-- Pearson correlation of each ordered pair of cleaned panel columns.
WITH clean AS ({{clean_harvest}})
SELECT 'campana' AS col_a, 'campana' AS col_b, regr_count(campana, campana) AS n, CASE WHEN regr_count(campana, campana) >= 2 AND regr_sxx(campana, campana) > 0 AND regr_syy(campana, campana) > 0 THEN regr_sxy(campana, campana) / sqrt(regr_sxx(campana, campana) * regr_syy(campana, campana)) END AS corr FROM clean
UNION ALL SELECT 'campana' AS col_a, 'altitud' AS col_b, regr_count(altitud, campana) AS n, CASE WHEN regr_count(altitud, campana) >= 2 AND regr_sxx(altitud, campana) > 0 AND regr_syy(altitud, campana) > 0 THEN regr_sxy(altitud, campana) / sqrt(regr_sxx(altitud, campana) * regr_syy(altitud, campana)) END AS corr FROM clean
UNION ALL SELECT 'campana' AS col_a, 'variedad' AS col_b, regr_count(variedad, campana) AS n, CASE WHEN regr_count(variedad, campana) >= 2 AND regr_sxx(variedad, campana) > 0 AND regr_syy(variedad, campana) > 0 THEN regr_sxy(variedad, campana) / sqrt(regr_sxx(variedad, campana) * regr_syy(variedad, campana)) END AS corr FROM clean
UNION ALL SELECT 'campana' AS col_a, 'modo' AS col_b, regr_count(modo, campana) AS n, CASE WHEN regr_count(modo, campana) >= 2 AND regr_sxx(modo, campana) > 0 AND regr_syy(modo, campana) > 0 THEN regr_sxy(modo, campana) / sqrt(regr_sxx(modo, campana) * regr_syy(modo, campana)) END AS corr FROM clean
UNION ALL SELECT 'campana' AS col_a, 'tipo' AS col_b, regr_count(tipo, campana) AS n, CASE WHEN regr_count(tipo, campana) >= 2 AND regr_sxx(tipo, campana) > 0 AND regr_syy(tipo, campana) > 0 THEN regr_sxy(tipo, campana) / sqrt(regr_sxx(tipo, campana) * regr_syy(tipo, campana)) END AS corr FROM clean
UNION ALL SELECT 'campana' AS col_a, 'color' AS col_b, regr_count(color, campana) AS n, CASE WHEN regr_count(color, campana) >= 2 AND regr_sxx(color, campana) > 0 AND regr_syy(color, campana) > 0 THEN regr_sxy(color, campana) / sqrt(regr_sxx(color, campana) * regr_syy(color, campana)) END AS corr FROM clean
UNION ALL SELECT 'campana' AS col_a, 'superficie' AS col_b, regr_count(superficie, campana) AS n, CASE WHEN regr_count(superficie, campana) >= 2 AND regr_sxx(superficie, campana) > 0 AND regr_syy(superficie, campana) > 0 THEN regr_sxy(superficie, campana) / sqrt(regr_sxx(superficie, campana) * regr_syy(superficie, campana)) END AS corr FROM clean
UNION ALL SELECT 'campana' AS col_a, 'produccion' AS col_b, regr_count(produccion, campana) AS n, CASE WHEN regr_count(produccion, campana) >= 2 AND regr_sxx(produccion, campana) > 0 AND regr_syy(produccion, campana) > 0 THEN regr_sxy(produccion, campana) / sqrt(regr_sxx(produccion, campana) * regr_syy(produccion, campana)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'campana' AS col_b, regr_count(campana, altitud) AS n, CASE WHEN regr_count(campana, altitud) >= 2 AND regr_sxx(campana, altitud) > 0 AND regr_syy(campana, altitud) > 0 THEN regr_sxy(campana, altitud) / sqrt(regr_sxx(campana, altitud) * regr_syy(campana, altitud)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'altitud' AS col_b, regr_count(altitud, altitud) AS n, CASE WHEN regr_count(altitud, altitud) >= 2 AND regr_sxx(altitud, altitud) > 0 AND regr_syy(altitud, altitud) > 0 THEN regr_sxy(altitud, altitud) / sqrt(regr_sxx(altitud, altitud) * regr_syy(altitud, altitud)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'variedad' AS col_b, regr_count(variedad, altitud) AS n, CASE WHEN regr_count(variedad, altitud) >= 2 AND regr_sxx(variedad, altitud) > 0 AND regr_syy(variedad, altitud) > 0 THEN regr_sxy(variedad, altitud) / sqrt(regr_sxx(variedad, altitud) * regr_syy(variedad, altitud)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'modo' AS col_b, regr_count(modo, altitud) AS n, CASE WHEN regr_count(modo, altitud) >= 2 AND regr_sxx(modo, altitud) > 0 AND regr_syy(modo, altitud) > 0 THEN regr_sxy(modo, altitud) / sqrt(regr_sxx(modo, altitud) * regr_syy(modo, altitud)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'tipo' AS col_b, regr_count(tipo, altitud) AS n, CASE WHEN regr_count(tipo, altitud) >= 2 AND regr_sxx(tipo, altitud) > 0 AND regr_syy(tipo, altitud) > 0 THEN regr_sxy(tipo, altitud) / sqrt(regr_sxx(tipo, altitud) * regr_syy(tipo, altitud)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'color' AS col_b, regr_count(color, altitud) AS n, CASE WHEN regr_count(color, altitud) >= 2 AND regr_sxx(color, altitud) > 0 AND regr_syy(color, altitud) > 0 THEN regr_sxy(color, altitud) / sqrt(regr_sxx(color, altitud) * regr_syy(color, altitud)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'superficie' AS col_b, regr_count(superficie, altitud) AS n, CASE WHEN regr_count(superficie, altitud) >= 2 AND regr_sxx(superficie, altitud) > 0 AND regr_syy(superficie, altitud) > 0 THEN regr_sxy(superficie, altitud) / sqrt(regr_sxx(superficie, altitud) * regr_syy(superficie, altitud)) END AS corr FROM clean
UNION ALL SELECT 'altitud' AS col_a, 'produccion' AS col_b, regr_count(produccion, altitud) AS n, CASE WHEN regr_count(produccion, altitud) >= 2 AND regr_sxx(produccion, altitud) > 0 AND regr_syy(produccion, altitud) > 0 THEN regr_sxy(produccion, altitud) / sqrt(regr_sxx(produccion, altitud) * regr_syy(produccion, altitud)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'campana' AS col_b, regr_count(campana, variedad) AS n, CASE WHEN regr_count(campana, variedad) >= 2 AND regr_sxx(campana, variedad) > 0 AND regr_syy(campana, variedad) > 0 THEN regr_sxy(campana, variedad) / sqrt(regr_sxx(campana, variedad) * regr_syy(campana, variedad)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'altitud' AS col_b, regr_count(altitud, variedad) AS n, CASE WHEN regr_count(altitud, variedad) >= 2 AND regr_sxx(altitud, variedad) > 0 AND regr_syy(altitud, variedad) > 0 THEN regr_sxy(altitud, variedad) / sqrt(regr_sxx(altitud, variedad) * regr_syy(altitud, variedad)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'variedad' AS col_b, regr_count(variedad, variedad) AS n, CASE WHEN regr_count(variedad, variedad) >= 2 AND regr_sxx(variedad, variedad) > 0 AND regr_syy(variedad, variedad) > 0 THEN regr_sxy(variedad, variedad) / sqrt(regr_sxx(variedad, variedad) * regr_syy(variedad, variedad)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'modo' AS col_b, regr_count(modo, variedad) AS n, CASE WHEN regr_count(modo, variedad) >= 2 AND regr_sxx(modo, variedad) > 0 AND regr_syy(modo, variedad) > 0 THEN regr_sxy(modo, variedad) / sqrt(regr_sxx(modo, variedad) * regr_syy(modo, variedad)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'tipo' AS col_b, regr_count(tipo, variedad) AS n, CASE WHEN regr_count(tipo, variedad) >= 2 AND regr_sxx(tipo, variedad) > 0 AND regr_syy(tipo, variedad) > 0 THEN regr_sxy(tipo, variedad) / sqrt(regr_sxx(tipo, variedad) * regr_syy(tipo, variedad)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'color' AS col_b, regr_count(color, variedad) AS n, CASE WHEN regr_count(color, variedad) >= 2 AND regr_sxx(color, variedad) > 0 AND regr_syy(color, variedad) > 0 THEN regr_sxy(color, variedad) / sqrt(regr_sxx(color, variedad) * regr_syy(color, variedad)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'superficie' AS col_b, regr_count(superficie, variedad) AS n, CASE WHEN regr_count(superficie, variedad) >= 2 AND regr_sxx(superficie, variedad) > 0 AND regr_syy(superficie, variedad) > 0 THEN regr_sxy(superficie, variedad) / sqrt(regr_sxx(superficie, variedad) * regr_syy(superficie, variedad)) END AS corr FROM clean
UNION ALL SELECT 'variedad' AS col_a, 'produccion' AS col_b, regr_count(produccion, variedad) AS n, CASE WHEN regr_count(produccion, variedad) >= 2 AND regr_sxx(produccion, variedad) > 0 AND regr_syy(produccion, variedad) > 0 THEN regr_sxy(produccion, variedad) / sqrt(regr_sxx(produccion, variedad) * regr_syy(produccion, variedad)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'campana' AS col_b, regr_count(campana, modo) AS n, CASE WHEN regr_count(campana, modo) >= 2 AND regr_sxx(campana, modo) > 0 AND regr_syy(campana, modo) > 0 THEN regr_sxy(campana, modo) / sqrt(regr_sxx(campana, modo) * regr_syy(campana, modo)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'altitud' AS col_b, regr_count(altitud, modo) AS n, CASE WHEN regr_count(altitud, modo) >= 2 AND regr_sxx(altitud, modo) > 0 AND regr_syy(altitud, modo) > 0 THEN regr_sxy(altitud, modo) / sqrt(regr_sxx(altitud, modo) * regr_syy(altitud, modo)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'variedad' AS col_b, regr_count(variedad, modo) AS n, CASE WHEN regr_count(variedad, modo) >= 2 AND regr_sxx(variedad, modo) > 0 AND regr_syy(variedad, modo) > 0 THEN regr_sxy(variedad, modo) / sqrt(regr_sxx(variedad, modo) * regr_syy(variedad, modo)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'modo' AS col_b, regr_count(modo, modo) AS n, CASE WHEN regr_count(modo, modo) >= 2 AND regr_sxx(modo, modo) > 0 AND regr_syy(modo, modo) > 0 THEN regr_sxy(modo, modo) / sqrt(regr_sxx(modo, modo) * regr_syy(modo, modo)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'tipo' AS col_b, regr_count(tipo, modo) AS n, CASE WHEN regr_count(tipo, modo) >= 2 AND regr_sxx(tipo, modo) > 0 AND regr_syy(tipo, modo) > 0 THEN regr_sxy(tipo, modo) / sqrt(regr_sxx(tipo, modo) * regr_syy(tipo, modo)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'color' AS col_b, regr_count(color, modo) AS n, CASE WHEN regr_count(color, modo) >= 2 AND regr_sxx(color, modo) > 0 AND regr_syy(color, modo) > 0 THEN regr_sxy(color, modo) / sqrt(regr_sxx(color, modo) * regr_syy(color, modo)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'superficie' AS col_b, regr_count(superficie, modo) AS n, CASE WHEN regr_count(superficie, modo) >= 2 AND regr_sxx(superficie, modo) > 0 AND regr_syy(superficie, modo) > 0 THEN regr_sxy(superficie, modo) / sqrt(regr_sxx(superficie, modo) * regr_syy(superficie, modo)) END AS corr FROM clean
UNION ALL SELECT 'modo' AS col_a, 'produccion' AS col_b, regr_count(produccion, modo) AS n, CASE WHEN regr_count(produccion, modo) >= 2 AND regr_sxx(produccion, modo) > 0 AND regr_syy(produccion, modo) > 0 THEN regr_sxy(produccion, modo) / sqrt(regr_sxx(produccion, modo) * regr_syy(produccion, modo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'campana' AS col_b, regr_count(campana, tipo) AS n, CASE WHEN regr_count(campana, tipo) >= 2 AND regr_sxx(campana, tipo) > 0 AND regr_syy(campana, tipo) > 0 THEN regr_sxy(campana, tipo) / sqrt(regr_sxx(campana, tipo) * regr_syy(campana, tipo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'altitud' AS col_b, regr_count(altitud, tipo) AS n, CASE WHEN regr_count(altitud, tipo) >= 2 AND regr_sxx(altitud, tipo) > 0 AND regr_syy(altitud, tipo) > 0 THEN regr_sxy(altitud, tipo) / sqrt(regr_sxx(altitud, tipo) * regr_syy(altitud, tipo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'variedad' AS col_b, regr_count(variedad, tipo) AS n, CASE WHEN regr_count(variedad, tipo) >= 2 AND regr_sxx(variedad, tipo) > 0 AND regr_syy(variedad, tipo) > 0 THEN regr_sxy(variedad, tipo) / sqrt(regr_sxx(variedad, tipo) * regr_syy(variedad, tipo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'modo' AS col_b, regr_count(modo, tipo) AS n, CASE WHEN regr_count(modo, tipo) >= 2 AND regr_sxx(modo, tipo) > 0 AND regr_syy(modo, tipo) > 0 THEN regr_sxy(modo, tipo) / sqrt(regr_sxx(modo, tipo) * regr_syy(modo, tipo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'tipo' AS col_b, regr_count(tipo, tipo) AS n, CASE WHEN regr_count(tipo, tipo) >= 2 AND regr_sxx(tipo, tipo) > 0 AND regr_syy(tipo, tipo) > 0 THEN regr_sxy(tipo, tipo) / sqrt(regr_sxx(tipo, tipo) * regr_syy(tipo, tipo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'color' AS col_b, regr_count(color, tipo) AS n, CASE WHEN regr_count(color, tipo) >= 2 AND regr_sxx(color, tipo) > 0 AND regr_syy(color, tipo) > 0 THEN regr_sxy(color, tipo) / sqrt(regr_sxx(color, tipo) * regr_syy(color, tipo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'superficie' AS col_b, regr_count(superficie, tipo) AS n, CASE WHEN regr_count(superficie, tipo) >= 2 AND regr_sxx(superficie, tipo) > 0 AND regr_syy(superficie, tipo) > 0 THEN regr_sxy(superficie, tipo) / sqrt(regr_sxx(superficie, tipo) * regr_syy(superficie, tipo)) END AS corr FROM clean
UNION ALL SELECT 'tipo' AS col_a, 'produccion' AS col_b, regr_count(produccion, tipo) AS n, CASE WHEN regr_count(produccion, tipo) >= 2 AND regr_sxx(produccion, tipo) > 0 AND regr_syy(produccion, tipo) > 0 THEN regr_sxy(produccion, tipo) / sqrt(regr_sxx(produccion, tipo) * regr_syy(produccion, tipo)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'campana' AS col_b, regr_count(campana, color) AS n, CASE WHEN regr_count(campana, color) >= 2 AND regr_sxx(campana, color) > 0 AND regr_syy(campana, color) > 0 THEN regr_sxy(campana, color) / sqrt(regr_sxx(campana, color) * regr_syy(campana, color)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'altitud' AS col_b, regr_count(altitud, color) AS n, CASE WHEN regr_count(altitud, color) >= 2 AND regr_sxx(altitud, color) > 0 AND regr_syy(altitud, color) > 0 THEN regr_sxy(altitud, color) / sqrt(regr_sxx(altitud, color) * regr_syy(altitud, color)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'variedad' AS col_b, regr_count(variedad, color) AS n, CASE WHEN regr_count(variedad, color) >= 2 AND regr_sxx(variedad, color) > 0 AND regr_syy(variedad, color) > 0 THEN regr_sxy(variedad, color) / sqrt(regr_sxx(variedad, color) * regr_syy(variedad, color)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'modo' AS col_b, regr_count(modo, color) AS n, CASE WHEN regr_count(modo, color) >= 2 AND regr_sxx(modo, color) > 0 AND regr_syy(modo, color) > 0 THEN regr_sxy(modo, color) / sqrt(regr_sxx(modo, color) * regr_syy(modo, color)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'tipo' AS col_b, regr_count(tipo, color) AS n, CASE WHEN regr_count(tipo, color) >= 2 AND regr_sxx(tipo, color) > 0 AND regr_syy(tipo, color) > 0 THEN regr_sxy(tipo, color) / sqrt(regr_sxx(tipo, color) * regr_syy(tipo, color)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'color' AS col_b, regr_count(color, color) AS n, CASE WHEN regr_count(color, color) >= 2 AND regr_sxx(color, color) > 0 AND regr_syy(color, color) > 0 THEN regr_sxy(color, color) / sqrt(regr_sxx(color, color) * regr_syy(color, color)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'superficie' AS col_b, regr_count(superficie, color) AS n, CASE WHEN regr_count(superficie, color) >= 2 AND regr_sxx(superficie, color) > 0 AND regr_syy(superficie, color) > 0 THEN regr_sxy(superficie, color) / sqrt(regr_sxx(superficie, color) * regr_syy(superficie, color)) END AS corr FROM clean
UNION ALL SELECT 'color' AS col_a, 'produccion' AS col_b, regr_count(produccion, color) AS n, CASE WHEN regr_count(produccion, color) >= 2 AND regr_sxx(produccion, color) > 0 AND regr_syy(produccion, color) > 0 THEN regr_sxy(produccion, color) / sqrt(regr_sxx(produccion, color) * regr_syy(produccion, color)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'campana' AS col_b, regr_count(campana, superficie) AS n, CASE WHEN regr_count(campana, superficie) >= 2 AND regr_sxx(campana, superficie) > 0 AND regr_syy(campana, superficie) > 0 THEN regr_sxy(campana, superficie) / sqrt(regr_sxx(campana, superficie) * regr_syy(campana, superficie)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'altitud' AS col_b, regr_count(altitud, superficie) AS n, CASE WHEN regr_count(altitud, superficie) >= 2 AND regr_sxx(altitud, superficie) > 0 AND regr_syy(altitud, superficie) > 0 THEN regr_sxy(altitud, superficie) / sqrt(regr_sxx(altitud, superficie) * regr_syy(altitud, superficie)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'variedad' AS col_b, regr_count(variedad, superficie) AS n, CASE WHEN regr_count(variedad, superficie) >= 2 AND regr_sxx(variedad, superficie) > 0 AND regr_syy(variedad, superficie) > 0 THEN regr_sxy(variedad, superficie) / sqrt(regr_sxx(variedad, superficie) * regr_syy(variedad, superficie)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'modo' AS col_b, regr_count(modo, superficie) AS n, CASE WHEN regr_count(modo, superficie) >= 2 AND regr_sxx(modo, superficie) > 0 AND regr_syy(modo, superficie) > 0 THEN regr_sxy(modo, superficie) / sqrt(regr_sxx(modo, superficie) * regr_syy(modo, superficie)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'tipo' AS col_b, regr_count(tipo, superficie) AS n, CASE WHEN regr_count(tipo, superficie) >= 2 AND regr_sxx(tipo, superficie) > 0 AND regr_syy(tipo, superficie) > 0 THEN regr_sxy(tipo, superficie) / sqrt(regr_sxx(tipo, superficie) * regr_syy(tipo, superficie)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'color' AS col_b, regr_count(color, superficie) AS n, CASE WHEN regr_count(color, superficie) >= 2 AND regr_sxx(color, superficie) > 0 AND regr_syy(color, superficie) > 0 THEN regr_sxy(color, superficie) / sqrt(regr_sxx(color, superficie) * regr_syy(color, superficie)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'superficie' AS col_b, regr_count(superficie, superficie) AS n, CASE WHEN regr_count(superficie, superficie) >= 2 AND regr_sxx(superficie, superficie) > 0 AND regr_syy(superficie, superficie) > 0 THEN regr_sxy(superficie, superficie) / sqrt(regr_sxx(superficie, superficie) * regr_syy(superficie, superficie)) END AS corr FROM clean
UNION ALL SELECT 'superficie' AS col_a, 'produccion' AS col_b, regr_count(produccion, superficie) AS n, CASE WHEN regr_count(produccion, superficie) >= 2 AND regr_sxx(produccion, superficie) > 0 AND regr_syy(produccion, superficie) > 0 THEN regr_sxy(produccion, superficie) / sqrt(regr_sxx(produccion, superficie) * regr_syy(produccion, superficie)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'campana' AS col_b, regr_count(campana, produccion) AS n, CASE WHEN regr_count(campana, produccion) >= 2 AND regr_sxx(campana, produccion) > 0 AND regr_syy(campana, produccion) > 0 THEN regr_sxy(campana, produccion) / sqrt(regr_sxx(campana, produccion) * regr_syy(campana, produccion)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'altitud' AS col_b, regr_count(altitud, produccion) AS n, CASE WHEN regr_count(altitud, produccion) >= 2 AND regr_sxx(altitud, produccion) > 0 AND regr_syy(altitud, produccion) > 0 THEN regr_sxy(altitud, produccion) / sqrt(regr_sxx(altitud, produccion) * regr_syy(altitud, produccion)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'variedad' AS col_b, regr_count(variedad, produccion) AS n, CASE WHEN regr_count(variedad, produccion) >= 2 AND regr_sxx(variedad, produccion) > 0 AND regr_syy(variedad, produccion) > 0 THEN regr_sxy(variedad, produccion) / sqrt(regr_sxx(variedad, produccion) * regr_syy(variedad, produccion)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'modo' AS col_b, regr_count(modo, produccion) AS n, CASE WHEN regr_count(modo, produccion) >= 2 AND regr_sxx(modo, produccion) > 0 AND regr_syy(modo, produccion) > 0 THEN regr_sxy(modo, produccion) / sqrt(regr_sxx(modo, produccion) * regr_syy(modo, produccion)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'tipo' AS col_b, regr_count(tipo, produccion) AS n, CASE WHEN regr_count(tipo, produccion) >= 2 AND regr_sxx(tipo, produccion) > 0 AND regr_syy(tipo, produccion) > 0 THEN regr_sxy(tipo, produccion) / sqrt(regr_sxx(tipo, produccion) * regr_syy(tipo, produccion)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'color' AS col_b, regr_count(color, produccion) AS n, CASE WHEN regr_count(color, produccion) >= 2 AND regr_sxx(color, produccion) > 0 AND regr_syy(color, produccion) > 0 THEN regr_sxy(color, produccion) / sqrt(regr_sxx(color, produccion) * regr_syy(color, produccion)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'superficie' AS col_b, regr_count(superficie, produccion) AS n, CASE WHEN regr_count(superficie, produccion) >= 2 AND regr_sxx(superficie, produccion) > 0 AND regr_syy(superficie, produccion) > 0 THEN regr_sxy(superficie, produccion) / sqrt(regr_sxx(superficie, produccion) * regr_syy(superficie, produccion)) END AS corr FROM clean
UNION ALL SELECT 'produccion' AS col_a, 'produccion' AS col_b, regr_count(produccion, produccion) AS n, CASE WHEN regr_count(produccion, produccion) >= 2 AND regr_sxx(produccion, produccion) > 0 AND regr_syy(produccion, produccion) > 0 THEN regr_sxy(produccion, produccion) / sqrt(regr_sxx(produccion, produccion) * regr_syy(produccion, produccion)) END AS corr FROM clean
