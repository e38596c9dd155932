-- Precision, recall, F1 and support per class (named by ascending position), plus a weighted total.
WITH lab AS (
    SELECT run_id, label, prediction FROM model_outputs WHERE label IS NOT NULL
), classes AS (
    SELECT DISTINCT run_id, label AS c FROM lab
    UNION
    SELECT DISTINCT run_id, prediction AS c FROM lab
), ranked AS (
    SELECT run_id, c, row_number() OVER (PARTITION BY run_id ORDER BY c) AS pos FROM classes
), per_true AS (
    SELECT run_id, label AS c, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS hits
    FROM lab GROUP BY run_id, label
), per_pred AS (
    SELECT run_id, prediction AS c, count(*) AS predicted FROM lab GROUP BY run_id, prediction
), base AS (
    SELECT r.run_id, r.c AS label,
           CASE r.pos WHEN 1 THEN 'positive' WHEN 2 THEN 'negative' ELSE CAST(r.c AS VARCHAR) END AS class_name,
           coalesce(t.support, 0) AS support, coalesce(t.hits, 0) AS hits, coalesce(p.predicted, 0) AS predicted
    FROM ranked r
    LEFT JOIN per_true t ON t.run_id = r.run_id AND t.c = r.c
    LEFT JOIN per_pred p ON p.run_id = r.run_id AND p.c = r.c
), pr AS (
    SELECT run_id, label, class_name, support,
           CASE WHEN predicted > 0 THEN hits::DOUBLE / predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN hits::DOUBLE / support ELSE 0.0 END AS recall
    FROM base
), f AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
    FROM pr
)
SELECT run_id, label, class_name, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL
SELECT run_id, NULL::DOUBLE, 'avg / total',
       sum(precision * support) / sum(support),
       sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support),
       sum(support)::BIGINT
FROM f GROUP BY run_id
