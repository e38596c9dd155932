-- The id and prediction of every scored row.
SELECT id, prediction FROM model_outputs
