-- uses: canonical_test_pairs, canonical_ratings, co_rating_neighbours
WITH book_means AS (
    SELECT book_id, avg(rating) AS book_mean FROM canonical_ratings GROUP BY ALL
), deviations AS (
    SELECT user_id, book_id AS neighbour_id, avg(rating - book_mean) AS deviation
    FROM canonical_ratings JOIN book_means USING (book_id)
    GROUP BY ALL
), shifts AS (
    SELECT row_ord, count(*) AS used, sum(similarity * deviation) / sum(similarity) AS shift
    FROM canonical_test_pairs
    JOIN co_rating_neighbours USING (book_id)
    JOIN deviations USING (user_id, neighbour_id)
    GROUP BY ALL
), unclipped AS (
    SELECT *, coalesce(book_mean, (SELECT avg(rating) FROM canonical_ratings)) + coalesce(shift, 0) AS value
    FROM canonical_test_pairs
    LEFT JOIN book_means USING (book_id)
    LEFT JOIN shifts USING (row_ord)
)
SELECT row_ord, user_id, book_id_original AS book_id, coalesce(used, 0) AS neighbours_used,
       CASE WHEN value < 0 THEN 0 WHEN value > 10 THEN 10 ELSE value END AS rating_predict
FROM unclipped
