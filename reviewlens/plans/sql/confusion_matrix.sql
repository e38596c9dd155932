-- Rows per (true class, predicted class) over every pair of a run's classes, zero cells included.
WITH lab AS (
    SELECT run_id, label, prediction FROM model_outputs WHERE label IS NOT NULL
), classes AS (
    SELECT DISTINCT run_id, label AS c FROM lab
    UNION
    SELECT DISTINCT run_id, prediction AS c FROM lab
), counts AS (
    SELECT run_id, label, prediction, count(*) AS n FROM lab GROUP BY run_id, label, prediction
)
SELECT a.run_id, a.c AS label, b.c AS prediction, coalesce(counts.n, 0)::BIGINT AS n
FROM classes a
JOIN classes b ON a.run_id = b.run_id
LEFT JOIN counts ON counts.run_id = a.run_id AND counts.label = a.c AND counts.prediction = b.c
