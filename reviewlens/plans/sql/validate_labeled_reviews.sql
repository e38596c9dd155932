-- Each labelled row with its status: bad_label, no_text or ok.
WITH c AS (
    SELECT id, TRY_CAST(trim(label) AS DOUBLE) AS label, review FROM labeled_reviews
)
SELECT id, label, review,
       CASE WHEN label IS NULL OR label NOT IN (0.0, 1.0) THEN 'bad_label'
            WHEN review IS NULL OR regexp_full_match(review,
                 '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
                 THEN 'no_text'
            ELSE 'ok' END AS status
FROM c
