-- Area under ROC of hard predictions per run: (TP / P + TN / N) / 2.
WITH c AS (
    SELECT run_id,
           count(*) FILTER (WHERE label = 1.0) AS p,
           count(*) FILTER (WHERE label = 0.0) AS n,
           count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
           count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn
    FROM model_outputs WHERE label IS NOT NULL GROUP BY run_id
)
SELECT run_id, CASE WHEN p > 0 AND n > 0 THEN (tp::DOUBLE / p + tn::DOUBLE / n) / 2 END AS auc FROM c
