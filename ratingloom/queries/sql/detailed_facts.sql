-- uses: stacked_facts, canonical_book_ids, canonical_catalog, repair_user_ages
SELECT source, user_id, coalesce(canonical_id, f.book_id) AS book_id, f.book_id AS book_id_original, rating, event_time,
       gender, age, c.* EXCLUDE (book_id, edition_count), batch_day, row_ord
FROM stacked_facts f
LEFT JOIN repair_user_ages USING (user_id)
LEFT JOIN canonical_book_ids m ON m.book_id = f.book_id
LEFT JOIN canonical_catalog c ON c.book_id = coalesce(canonical_id, f.book_id)
