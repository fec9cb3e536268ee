-- uses: usable_predictions, true_ratings
SELECT file_name, user_id, book_id, stage, rating, prediction
FROM usable_predictions
JOIN true_ratings USING (user_id, book_id)
