-- Lower-cased review cut at every single ASCII white-space character, trailing empty strings dropped.
WITH t AS (
    SELECT id, lower(coalesce(review, '')) AS low FROM labeled_reviews
), trimmed AS (
    SELECT id, low, regexp_replace(low, '[ \t\n\x0B\f\r]+$', '') AS body FROM t
)
SELECT id,
       CASE WHEN low = '' THEN ['']
            WHEN body = '' THEN []::VARCHAR[]
            ELSE string_split_regex(body, '[ \t\n\x0B\f\r]') END AS tokens
FROM trimmed
