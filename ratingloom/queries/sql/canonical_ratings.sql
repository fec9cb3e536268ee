-- uses: canonical_log, canonical_catalog
SELECT user_id, book_id, book_id_original, author_id, rating, event_time
FROM canonical_log
LEFT JOIN canonical_catalog USING (book_id)
WHERE has_read = 1 AND rating IS NOT NULL
