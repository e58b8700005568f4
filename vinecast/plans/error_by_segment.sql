-- Absolute error of the group-mean baseline summarised per variety.
SELECT variedad, count(*) AS rows, avg(abs_error) AS mean_abs_error, max(abs_error) AS max_abs_error,
  stddev_samp(abs_error) AS std_abs_error
FROM ({{residuals}}) GROUP BY variedad
