-- The text label read as a number (surrounding spaces ignored), null when it is not one.
SELECT id, TRY_CAST(trim(label) AS DOUBLE) AS label, review FROM labeled_reviews
