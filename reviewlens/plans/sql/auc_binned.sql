-- Area under ROC after merging consecutive distinct scores (descending) into groups of
-- floor(m / 1000) when that is at least 2; each group is one curve point.
WITH lab AS (
    SELECT run_id, score, label FROM model_outputs WHERE label IS NOT NULL
), s AS (
    SELECT run_id, score,
           count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
    FROM lab GROUP BY run_id, score
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) - 1 AS r,
           count(*) OVER (PARTITION BY run_id) AS m
    FROM s
), binned AS (
    SELECT run_id,
           CASE WHEN m // 1000 >= 2 THEN r // (m // 1000) ELSE r END AS bin,
           sum(p) AS p, sum(n) AS n
    FROM ranked GROUP BY ALL
), cum AS (
    SELECT run_id, p, n,
           sum(p) OVER (PARTITION BY run_id ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
    FROM binned
), totals AS (
    SELECT run_id, sum(p) AS pos, sum(n) AS neg, sum(n * (2 * tp - p)) AS twice_area FROM cum GROUP BY run_id
)
SELECT run_id, CASE WHEN pos > 0 AND neg > 0 THEN twice_area::DOUBLE / (2.0 * pos * neg) END AS auc FROM totals
