-- uses: canonical_test_pairs, history_rating_stats, canonical_ratings
WITH overall AS (SELECT avg(rating) FROM canonical_ratings)
SELECT row_ord, user_id, book_id, book_id_original,
       coalesce(u.mean_rating, (FROM overall)) AS user_mean_rating, coalesce(u.ratings_count, 0) AS user_ratings_count,
       coalesce(b.mean_rating, (FROM overall)) AS book_mean_rating, coalesce(b.ratings_count, 0) AS book_ratings_count,
       coalesce(a.mean_rating, (FROM overall)) AS author_mean_rating
FROM canonical_test_pairs
LEFT JOIN history_rating_stats u ON u.entity = 'user' AND u.entity_id = user_id
LEFT JOIN history_rating_stats b ON b.entity = 'book' AND b.entity_id = book_id
LEFT JOIN history_rating_stats a ON a.entity = 'author' AND a.entity_id = author_id
