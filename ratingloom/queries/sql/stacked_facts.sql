SELECT 'train' AS source, user_id, book_id, if(isnan(rating), NULL, rating::DOUBLE) AS rating, event_time, batch_day
FROM reading_log
WHERE has_read = 1
UNION ALL BY NAME
SELECT 'test' AS source, user_id, book_id, row_ord
FROM test_pairs
