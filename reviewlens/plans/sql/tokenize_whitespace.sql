-- Maximal runs of characters that are not Unicode white space.
SELECT id,
       regexp_extract_all(coalesce(review, ''),
           '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS tokens
FROM labeled_reviews
