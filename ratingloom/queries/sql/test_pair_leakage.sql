-- uses: canonical_test_pairs, canonical_log
SELECT row_ord, user_id, t.book_id_original AS book_id,
       count(*) FILTER (has_read = 1 AND l.book_id_original = t.book_id_original) AS same_edition_reads,
       count(*) FILTER (has_read = 1 AND l.book_id_original <> t.book_id_original) AS other_edition_reads,
       count(*) FILTER (has_read = 0) AS shelved_rows,
       avg(rating) FILTER (has_read = 1) AS known_rating
FROM canonical_test_pairs t
JOIN canonical_log l USING (user_id, book_id)
WHERE has_read IN (0, 1)
GROUP BY ALL
