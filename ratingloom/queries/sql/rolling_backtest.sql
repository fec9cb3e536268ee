-- uses: canonical_ratings, temporal_split_points
WITH folds AS (
    SELECT train_percent, cut_time, lead(cut_time) OVER (ORDER BY train_percent) AS next_cut FROM temporal_split_points
), history AS (
    FROM folds JOIN canonical_ratings ON event_time <= cut_time
), means AS (
    SELECT train_percent, rating, o, coalesce(u, o) AS by_user, coalesce(b, o) AS by_book, coalesce(a, o) AS by_author
    FROM folds
    JOIN canonical_ratings ON event_time > cut_time AND event_time <= coalesce(next_cut, 'infinity')
    JOIN (SELECT train_percent, avg(rating) AS o FROM history GROUP BY ALL) USING (train_percent)
    LEFT JOIN (SELECT train_percent, user_id, avg(rating) AS u FROM history GROUP BY ALL) USING (train_percent, user_id)
    LEFT JOIN (SELECT train_percent, book_id, avg(rating) AS b FROM history GROUP BY ALL) USING (train_percent, book_id)
    LEFT JOIN (SELECT train_percent, author_id, avg(rating) AS a FROM history GROUP BY ALL)
        USING (train_percent, author_id)
), errors AS (
    SELECT train_percent, unnest(['overall', 'user', 'book', 'author', 'user_book']) AS predictor,
           least(10, greatest(0, unnest([o, by_user, by_book, by_author, by_user + by_book - o]))) - rating AS miss
    FROM means
)
SELECT train_percent, predictor, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - (rmse + mae) / 20 AS score
FROM errors
GROUP BY train_percent, predictor
