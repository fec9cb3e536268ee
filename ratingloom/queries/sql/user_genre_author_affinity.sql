-- uses: canonical_test_pairs, canonical_ratings, distinct_bridge
WITH tags AS (SELECT book_id, list(genre_id) AS genres FROM distinct_bridge GROUP BY book_id)
SELECT row_ord, t.user_id, t.book_id_original AS book_id,
       count(*) FILTER (r.author_id = t.author_id) AS author_count,
       avg(rating) FILTER (r.author_id = t.author_id) AS author_mean,
       count(*) FILTER (list_has_any(wanted.genres, rated.genres)) AS genre_count,
       avg(rating) FILTER (list_has_any(wanted.genres, rated.genres)) AS genre_mean
FROM canonical_test_pairs t
LEFT JOIN canonical_ratings r ON r.user_id = t.user_id AND r.book_id <> t.book_id
LEFT JOIN tags wanted ON wanted.book_id = t.book_id
LEFT JOIN tags rated ON rated.book_id = r.book_id
GROUP BY ALL
