-- uses: canonical_book_ids, canonical_catalog
SELECT row_ord, user_id, coalesce(canonical_id, t.book_id) AS book_id, t.book_id AS book_id_original, author_id
FROM test_pairs t
LEFT JOIN canonical_book_ids m ON m.book_id = t.book_id
LEFT JOIN canonical_catalog c ON c.book_id = coalesce(canonical_id, t.book_id)
