-- uses: filled_facts, temporal_split_points
WITH train AS (
    FROM filled_facts
    WHERE rating IS NOT NULL AND event_time <= (SELECT cut_time FROM temporal_split_points WHERE train_percent = 80)
), categories AS (
    SELECT rating,
           unnest(['user_id', 'book_id', 'gender', 'age', 'author_id', 'publication_year', 'language_code',
                   'publisher']) AS feature,
           unnest([user_id::VARCHAR, book_id::VARCHAR, gender, age::VARCHAR, author_id::VARCHAR,
                   publication_year::VARCHAR, language_code, publisher]) AS category
    FROM train
)
SELECT feature, category, count(*) AS ratings_count,
       (sum(rating) + 10 * (SELECT avg(rating) FROM train)) / (count(*) + 10) AS encoded
FROM categories
GROUP BY feature, category
