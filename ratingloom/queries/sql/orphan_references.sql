SELECT *, count(*) AS row_count
FROM (
    SELECT 'reading_log' AS table_name, 'user_id' AS column_name, user_id AS missing_id
    FROM reading_log ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'test_pairs', 'user_id', user_id FROM test_pairs ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'reading_log', 'book_id', book_id FROM reading_log ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'test_pairs', 'book_id', book_id FROM test_pairs ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'book_genres', 'book_id', book_id FROM book_genres ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'book_descriptions', 'book_id', book_id FROM book_descriptions ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'book_genres', 'genre_id', genre_id FROM book_genres ANTI JOIN genres USING (genre_id)
)
GROUP BY ALL
