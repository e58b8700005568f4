-- Per-row errors of the group-mean baseline, worst first.
SELECT *, produccion - prediction AS error, abs(produccion - prediction) AS abs_error
FROM ({{group_mean_baseline}}) WHERE produccion IS NOT NULL AND prediction IS NOT NULL
