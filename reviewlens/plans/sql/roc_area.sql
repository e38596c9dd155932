-- Trapezoid area under each run's ROC points, starting from (0, 0).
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
    SELECT run_id, score, sum(p) OVER w AS tp, sum(n) OVER w AS fp
    FROM s
    WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), seg AS (
    SELECT run_id,
           (fp - coalesce(lag(fp) OVER o, 0)) * (tp + coalesce(lag(tp) OVER o, 0)) / 2.0 AS area
    FROM pts
    WINDOW o AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT t.run_id,
       CASE WHEN t.pos > 0 AND t.neg > 0 THEN sum(seg.area)::DOUBLE / (t.pos * t.neg) END AS auc
FROM totals t JOIN seg ON seg.run_id = t.run_id
GROUP BY t.run_id, t.pos, t.neg
