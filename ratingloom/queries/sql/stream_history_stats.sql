-- uses: canonical_ratings
SELECT entity, entity_id, count(*) AS ratings_count, avg(rating) AS mean_rating, max(event_time) AS last_event_time
FROM (SELECT *, unnest(['user', 'book', 'author']) AS entity, unnest([user_id, book_id, author_id]) AS entity_id
      FROM canonical_ratings)
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id
