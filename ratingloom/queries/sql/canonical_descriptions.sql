-- uses: canonical_book_ids
SELECT coalesce(canonical_id, d.book_id) AS book_id, description, batch_day
FROM book_descriptions d
LEFT JOIN canonical_book_ids USING (book_id)
