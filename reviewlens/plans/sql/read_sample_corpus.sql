-- Rows whose id hashes (first 8 hex digits of md5('sample:' || id)) below 10% of 2^32.
SELECT id, TRY_CAST(trim(label) AS DOUBLE) AS label, review
FROM labeled_reviews
WHERE ('0x' || substr(md5('sample:' || id), 1, 8))::BIGINT < 0.1 * 4294967296
