-- uses: canonical_log
SELECT user_id, book_id, has_read, if(has_read = 1, l.rating, NULL) AS rating,
       min(event_time) OVER (PARTITION BY user_id, book_id) AS first_event_time, event_time AS last_event_time
FROM canonical_log l
WHERE has_read IN (0, 1) AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, book_id
                           ORDER BY event_time DESC, has_read DESC, l.rating DESC NULLS LAST) = 1
