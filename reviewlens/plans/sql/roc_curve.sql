-- ROC points per run at each distinct score (descending), collinear interior points dropped,
-- with a (0, 0) point first when the first kept point has false positives.
WITH lab AS (
    SELECT run_id, score, label FROM model_outputs WHERE label IS NOT NULL
), totals AS (
    SELECT run_id, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
    FROM lab GROUP BY run_id
), s AS (
    SELECT run_id, score,
           count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
    FROM lab GROUP BY run_id, score
), pts AS (
    SELECT run_id, score,
           sum(p) OVER w AS tp, sum(n) OVER w AS fp,
           row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS j,
           count(*) OVER (PARTITION BY run_id) AS m
    FROM s
    WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), nb AS (
    SELECT *,
           lag(tp) OVER o AS tp_prev, lead(tp) OVER o AS tp_next,
           lag(fp) OVER o AS fp_prev, lead(fp) OVER o AS fp_next
    FROM pts
    WINDOW o AS (PARTITION BY run_id ORDER BY score DESC)
), kept AS (
    SELECT * FROM nb
    WHERE m <= 2 OR j = 1 OR j = m OR NOT (tp_prev + tp_next = 2 * tp AND fp_prev + fp_next = 2 * fp)
), firsts AS (
    SELECT run_id, arg_max(fp, score) AS first_fp, max(score) AS top FROM kept GROUP BY run_id
), numbered AS (
    SELECT k.run_id,
           row_number() OVER (PARTITION BY k.run_id ORDER BY k.score DESC) - 1
             + CASE WHEN f.first_fp > 0 THEN 1 ELSE 0 END AS step,
           k.score AS threshold, k.tp, k.fp
    FROM kept k JOIN firsts f ON f.run_id = k.run_id
), all_points AS (
    SELECT * FROM numbered
    UNION ALL
    SELECT run_id, 0, top + 1, 0, 0 FROM firsts WHERE first_fp > 0
)
SELECT a.run_id, a.step::INTEGER AS step, a.threshold::DOUBLE AS threshold,
       CASE WHEN t.neg > 0 THEN a.fp::DOUBLE / t.neg END AS fpr,
       CASE WHEN t.pos > 0 THEN a.tp::DOUBLE / t.pos END AS tpr
FROM all_points a JOIN totals t ON t.run_id = a.run_id
