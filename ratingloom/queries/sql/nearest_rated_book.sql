-- uses: canonical_test_pairs, canonical_ratings, tfidf_weights
WITH candidates AS MATERIALIZED (
    SELECT row_ord, t.book_id AS target, r.book_id AS nearest_book_id, avg(rating) AS nearest_rating
    FROM canonical_test_pairs t
    JOIN canonical_ratings r ON r.user_id = t.user_id AND r.book_id <> t.book_id
    GROUP BY ALL
), target_terms AS MATERIALIZED (
    SELECT candidates.*, term_index, weight FROM candidates JOIN tfidf_weights ON book_id = target
), similarities AS (
    SELECT row_ord, nearest_book_id, sum(a.weight * b.weight) AS similarity, nearest_rating
    FROM target_terms a
    JOIN tfidf_weights b ON b.book_id = nearest_book_id AND b.term_index = a.term_index
    GROUP BY ALL
), nearest AS (
    FROM similarities
    QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY round(similarity, 9) DESC, nearest_book_id) = 1
)
SELECT * FROM test_pairs LEFT JOIN nearest USING (row_ord)
