-- McNemar's test for each pair of runs over the ids that both have scored.
WITH judged AS (
    SELECT run_id, id, bool_and(prediction = label) AS hit
    FROM model_outputs WHERE label IS NOT NULL GROUP BY run_id, id
), pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b,
           count(*) FILTER (WHERE a.hit AND b.hit) AS both_right,
           count(*) FILTER (WHERE a.hit AND NOT b.hit) AS only_a_right,
           count(*) FILTER (WHERE b.hit AND NOT a.hit) AS only_b_right,
           count(*) FILTER (WHERE NOT a.hit AND NOT b.hit) AS both_wrong
    FROM judged a JOIN judged b ON a.id = b.id AND a.run_id < b.run_id
    GROUP BY a.run_id, b.run_id
), tested AS (
    SELECT *, CASE WHEN only_a_right + only_b_right > 0
                   THEN (only_a_right - only_b_right)::DOUBLE ** 2 / (only_a_right + only_b_right) END AS statistic
    FROM pairs
)
SELECT *, CASE WHEN statistic > 3.841 THEN CASE WHEN only_a_right > only_b_right THEN run_a ELSE run_b END END AS better
FROM tested
