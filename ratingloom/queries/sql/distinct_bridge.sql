-- uses: canonical_book_ids
SELECT DISTINCT coalesce(canonical_id, g.book_id) AS book_id, genre_id
FROM book_genres g
LEFT JOIN canonical_book_ids USING (book_id)
