-- uses: true_ratings, usable_predictions
SELECT file_name, stage, user_id, book_id, truth_rows, coalesce(file_rows, 0) AS file_rows,
       row_number() OVER (PARTITION BY file_name, stage ORDER BY user_id, book_id) <= 5 AS is_example
FROM (FROM (SELECT DISTINCT file_name FROM submissions),
           (SELECT stage, user_id, book_id, count(*) AS truth_rows FROM true_ratings GROUP BY ALL))
ANTI JOIN usable_predictions USING (file_name, user_id, book_id)
LEFT JOIN (SELECT file_name, user_id, book_id, count(*) AS file_rows FROM submissions GROUP BY ALL)
    USING (file_name, user_id, book_id)
