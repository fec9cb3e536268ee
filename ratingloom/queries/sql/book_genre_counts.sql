-- uses: distinct_bridge, canonical_catalog
SELECT book_id, count(genre_id) AS book_genres_count
FROM distinct_bridge
FULL JOIN canonical_catalog USING (book_id)
GROUP BY book_id
