-- One comparison row per run: counts, class balance, accuracy and both areas under ROC.
WITH lab AS (
    SELECT run_id, score, label, prediction FROM model_outputs WHERE label IS NOT NULL
), counts AS (
    SELECT m.run_id, count(*) AS n_rows FROM model_outputs m GROUP BY m.run_id
), c AS (
    SELECT run_id, count(*) AS n_labelled,
           count(*) FILTER (WHERE label = 1.0) AS positives,
           count(*) FILTER (WHERE label = 0.0) AS negatives,
           count(*) FILTER (WHERE label = prediction) AS correct,
           count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
           count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn
    FROM lab GROUP BY run_id
), pairs AS (
    SELECT p.run_id,
           sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END::DOUBLE) AS wins
    FROM lab p JOIN lab n ON p.run_id = n.run_id AND p.label = 1.0 AND n.label = 0.0
    GROUP BY p.run_id
)
SELECT k.run_id,
       k.n_rows::BIGINT AS n_rows,
       coalesce(c.n_labelled, 0)::BIGINT AS n_labelled,
       coalesce(c.positives, 0)::BIGINT AS positives,
       coalesce(c.negatives, 0)::BIGINT AS negatives,
       CASE WHEN c.n_labelled > 0 THEN c.correct::DOUBLE / c.n_labelled END AS accuracy,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pairs.wins / (c.positives * c.negatives) END AS auc_scores,
       CASE WHEN c.positives > 0 AND c.negatives > 0
            THEN (c.tp::DOUBLE / c.positives + c.tn::DOUBLE / c.negatives) / 2 END AS auc_predictions
FROM counts k
LEFT JOIN c ON c.run_id = k.run_id
LEFT JOIN pairs ON pairs.run_id = k.run_id
