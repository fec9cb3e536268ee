-- uses: canonical_ratings
SELECT user_id, book_id, count(DISTINCT book_id_original) AS edition_count, count(*) AS rating_count,
       min(rating) AS min_rating, max(rating) AS max_rating,
       first(rating ORDER BY event_time DESC NULLS LAST, rating DESC) AS latest_rating
FROM canonical_ratings
GROUP BY user_id, book_id
HAVING edition_count >= 2
