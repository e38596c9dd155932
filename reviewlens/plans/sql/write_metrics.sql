-- Area under ROC from hard predictions per run, as a metric row and its text line.
WITH c AS (
    SELECT run_id,
           count(*) FILTER (WHERE label = 1.0) AS p,
           count(*) FILTER (WHERE label = 0.0) AS n,
           count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
           count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn
    FROM model_outputs WHERE label IS NOT NULL GROUP BY run_id
), v AS (
    SELECT run_id, CASE WHEN p > 0 AND n > 0 THEN (tp::DOUBLE / p + tn::DOUBLE / n) / 2 END AS value FROM c
)
SELECT run_id, 'Area under ROC' AS metric, value,
       'Area under ROC: ' || coalesce(CAST(value AS VARCHAR), 'null') AS line
FROM v
