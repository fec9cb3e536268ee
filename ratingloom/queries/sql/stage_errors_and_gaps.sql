-- uses: usable_predictions, true_ratings
SELECT file_name, stage, count(prediction) AS matched_rows, count(rating) - count(prediction) AS unmatched_rows,
       sqrt(avg(pow(prediction - rating, 2))) AS raw_rmse, avg(abs(prediction - rating)) AS raw_mae,
       coalesce(sqrt(avg(pow(clipped - rating, 2))), 0) AS rmse, coalesce(avg(abs(clipped - rating)), 0) AS mae,
       if(matched_rows = 0, 0, 1 - (rmse + mae) / 20) AS score
FROM (SELECT file_name, unnest(['public', 'private']) AS stage FROM submissions GROUP BY file_name)
LEFT JOIN true_ratings USING (stage)
LEFT JOIN usable_predictions USING (file_name, user_id, book_id)
GROUP BY file_name, stage
