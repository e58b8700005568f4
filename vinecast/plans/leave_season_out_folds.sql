-- Leave-one-season-out folds 19-21: test on the season, train on all others.
WITH t AS ({{training_frame}}), k AS (SELECT unnest([19, 20, 21]) AS fold), r AS (SELECT unnest(['train', 'test']) AS role)
SELECT CAST(k.fold AS INTEGER) AS fold, r.role,
  count(t.campana) AS rows, min(t.campana) AS min_campana, max(t.campana) AS max_campana
FROM k CROSS JOIN r LEFT JOIN t ON (r.role = 'train' AND t.campana <> k.fold) OR (r.role = 'test' AND t.campana = k.fold)
GROUP BY k.fold, r.role
