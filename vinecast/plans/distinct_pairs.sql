-- Distinct variety and colour pairs.
SELECT DISTINCT variedad, color FROM harvest
