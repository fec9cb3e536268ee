-- uses: canonical_test_pairs, canonical_ratings, description_embeddings
WITH profiles AS (
    SELECT user_id, dim_index, avg(component) AS taste, count(*) AS liked
    FROM (SELECT DISTINCT user_id, book_id FROM canonical_ratings WHERE rating >= 8)
    JOIN description_embeddings USING (book_id)
    GROUP BY ALL
)
SELECT row_ord, user_id, book_id_original AS book_id, coalesce(max(liked), 0) AS liked_books,
       sum(taste * component) / nullif(sqrt(sum(taste * taste) * sum(component * component)), 0) AS affinity
FROM canonical_test_pairs
LEFT JOIN profiles USING (user_id)
LEFT JOIN description_embeddings USING (book_id, dim_index)
GROUP BY row_ord, user_id, book_id_original
