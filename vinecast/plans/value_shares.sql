-- Count and percentage of each variety.
SELECT variedad, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM harvest WHERE variedad IS NOT NULL GROUP BY variedad
