-- Basic tokens whose lower-cased form is not a stop term, order and repeats kept.
WITH t AS (
    SELECT id, lower(coalesce(review, '')) AS low FROM labeled_reviews
), trimmed AS (
    SELECT id, low, regexp_replace(low, '[ \t\n\x0B\f\r]+$', '') AS body FROM t
), tok AS (
    SELECT id,
           CASE WHEN low = '' THEN ['']
                WHEN body = '' THEN []::VARCHAR[]
                ELSE string_split_regex(body, '[ \t\n\x0B\f\r]') END AS tokens,
           (SELECT list(lower(term)) FROM stop_terms) AS stops
    FROM trimmed
)
SELECT id, list_filter(tokens, lambda x: NOT list_contains(stops, lower(x))) AS tokens FROM tok
