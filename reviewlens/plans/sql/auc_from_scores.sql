-- Area under ROC per run: share of (positive, negative) row pairs ordered correctly, ties half.
WITH lab AS (
    SELECT run_id, score, label FROM model_outputs WHERE label IS NOT NULL
), totals AS (
    SELECT run_id,
           count(*) FILTER (WHERE label = 1.0) AS positives,
           count(*) FILTER (WHERE label = 0.0) AS negatives
    FROM lab GROUP BY run_id
), pairs AS (
    SELECT p.run_id,
           sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END::DOUBLE) AS wins
    FROM lab p JOIN lab n ON p.run_id = n.run_id AND p.label = 1.0 AND n.label = 0.0
    GROUP BY p.run_id
)
SELECT t.run_id,
       CASE WHEN t.positives > 0 AND t.negatives > 0 THEN pairs.wins / (t.positives * t.negatives) END AS auc,
       t.positives::BIGINT AS positives,
       t.negatives::BIGINT AS negatives
FROM totals t LEFT JOIN pairs ON pairs.run_id = t.run_id
