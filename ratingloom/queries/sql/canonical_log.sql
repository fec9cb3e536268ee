-- uses: canonical_book_ids
SELECT user_id, coalesce(canonical_id, l.book_id) AS book_id, l.book_id AS book_id_original, has_read,
       if(isnan(rating), NULL, rating::DOUBLE) AS rating, event_time, batch_day
FROM reading_log l
LEFT JOIN canonical_book_ids USING (book_id)
