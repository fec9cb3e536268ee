-- uses: join_predictions_to_truth, canonical_book_ids, history_rating_stats
WITH matches AS (
    SELECT file_name, rating, least(10, greatest(0, prediction)) AS clipped,
           unnest(['user', 'book']) AS entity, unnest([user_id, coalesce(canonical_id, book_id)]) AS entity_id
    FROM join_predictions_to_truth
    LEFT JOIN canonical_book_ids USING (book_id)
)
SELECT file_name, entity,
       CASE WHEN ratings_count IS NULL THEN '0' WHEN ratings_count < 5 THEN '1-4'
            WHEN ratings_count < 20 THEN '5-19' ELSE '20+' END AS depth_band,
       count(*) AS row_count, sqrt(avg(pow(clipped - rating, 2))) AS rmse, avg(abs(clipped - rating)) AS mae,
       avg(clipped) AS mean_prediction, avg(rating) AS mean_rating
FROM matches
LEFT JOIN history_rating_stats USING (entity, entity_id)
GROUP BY ALL
