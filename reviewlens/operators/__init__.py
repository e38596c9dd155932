"""DataFrame operators and Spark ML stages: features, splits, models, tuning, evaluation."""
