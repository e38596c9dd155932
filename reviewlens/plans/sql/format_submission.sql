-- Submission line per scored row: quoted id (inner quotes doubled), comma, class as an integer.
SELECT run_id, id, '"' || replace(id, '"', '""') || '",' || CAST(CAST(trunc(prediction) AS BIGINT) AS VARCHAR) AS line
FROM model_outputs
