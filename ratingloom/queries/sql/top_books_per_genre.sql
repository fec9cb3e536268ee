-- uses: canonical_ratings, distinct_bridge, canonical_catalog
WITH damped AS (
    SELECT book_id, count(*) AS ratings_count,
           (sum(rating) + 10 * (SELECT avg(rating) FROM canonical_ratings)) / (count(*) + 10) AS damped_mean
    FROM canonical_ratings
    GROUP BY book_id
)
SELECT genre_id, (row_number() OVER (PARTITION BY genre_id ORDER BY round(damped_mean, 9) DESC, book_id))::INT AS place,
       genre_name, book_id, title, ratings_count, damped_mean
FROM damped
JOIN distinct_bridge USING (book_id)
LEFT JOIN genres USING (genre_id)
LEFT JOIN canonical_catalog USING (book_id)
QUALIFY place <= 10
