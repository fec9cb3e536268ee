-- uses: temporal_split
WITH train AS (FROM temporal_split WHERE side = 'train'), overall AS (SELECT avg(rating) FROM train)
SELECT user_id, book_id, author_id, event_time, rating,
       coalesce(u.mean, (FROM overall)) AS user_mean_rating, coalesce(u.n, 0) AS user_ratings_count,
       coalesce(b.mean, (FROM overall)) AS book_mean_rating, coalesce(b.n, 0) AS book_ratings_count,
       coalesce(a.mean, (FROM overall)) AS author_mean_rating
FROM temporal_split
LEFT JOIN (SELECT user_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY ALL) u USING (user_id)
LEFT JOIN (SELECT book_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY ALL) b USING (book_id)
LEFT JOIN (SELECT author_id, avg(rating) AS mean FROM train GROUP BY ALL) a USING (author_id)
WHERE side = 'validation'
