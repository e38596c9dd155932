-- Labelled reviews followed by the negative and the positive product reviews, duplicates kept.
SELECT id, TRY_CAST(trim(label) AS DOUBLE) AS label, review FROM labeled_reviews
UNION ALL
SELECT CAST(id AS VARCHAR), label, review FROM product_reviews WHERE label = 0.0
UNION ALL
SELECT CAST(id AS VARCHAR), label, review FROM product_reviews WHERE label = 1.0
