-- uses: canonical_ratings, temporal_split_points
WITH cut AS (SELECT cut_time FROM temporal_split_points WHERE train_percent = 80)
SELECT if(event_time <= (FROM cut), 'train', 'validation') AS side, user_id, book_id, author_id, rating, event_time
FROM canonical_ratings
WHERE event_time IS NOT NULL
