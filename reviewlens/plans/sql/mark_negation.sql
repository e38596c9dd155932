-- A token gets _NEG when the last negation cue before it lies after the last closing mark
-- up to and including it.
WITH docs AS (
    SELECT row_number() OVER () AS rn, id,
           regexp_extract_all(coalesce(review, ''),
               '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS tok
    FROM labeled_reviews
), t AS (
    SELECT rn, id, unnest(tok) AS w, unnest(range(1, len(tok) + 1)) AS i FROM docs
), f AS (
    SELECT rn, id, w, i,
           max(CASE WHEN w LIKE '%n''t%' OR w IN ('never', 'no', 'nothing', 'nowhere', 'noone', 'none', 'not',
                   'havent', 'hasnt', 'hadnt', 'cant', 'couldnt', 'shouldnt', 'wont', 'wouldnt', 'dont',
                   'doesnt', 'didnt', 'isnt', 'arent', 'aint') THEN i END)
               OVER (PARTITION BY rn ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_cue,
           max(CASE WHEN w IN ('.', ':', ';', '!', '?') THEN i END)
               OVER (PARTITION BY rn ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_close
    FROM t
), m AS (
    SELECT rn, list(CASE WHEN last_cue IS NOT NULL AND last_cue > coalesce(last_close, 0) THEN w || '_NEG' ELSE w END
                    ORDER BY i) AS tokens
    FROM f GROUP BY rn
)
SELECT d.id, coalesce(m.tokens, []::VARCHAR[]) AS tokens
FROM docs d LEFT JOIN m ON m.rn = d.rn
