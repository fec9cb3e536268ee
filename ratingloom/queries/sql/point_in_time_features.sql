-- uses: canonical_ratings
SELECT user_id, book_id, event_time, rating,
       coalesce(avg(rating) OVER by_user, avg(rating) OVER overall) AS user_mean_rating,
       count(*) OVER by_user AS user_ratings_count,
       coalesce(avg(rating) OVER by_book, avg(rating) OVER overall) AS book_mean_rating,
       count(*) OVER by_book AS book_ratings_count,
       coalesce(if(author_id IS NULL, NULL, avg(rating) OVER by_author), avg(rating) OVER overall) AS author_mean_rating
FROM (SELECT *, epoch_us(event_time) AS instant FROM canonical_ratings WHERE event_time IS NOT NULL)
WINDOW overall AS (ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_user AS (PARTITION BY user_id ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_book AS (PARTITION BY book_id ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_author AS (PARTITION BY author_id ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
