-- uses: accepted_cells
SELECT file_id, record_no,
       max(as_integer) FILTER (header = 'user_id') AS user_id,
       max(as_integer) FILTER (header = 'book_id') AS book_id,
       (max(as_integer) FILTER (header = 'has_read'))::INT AS has_read,
       max(as_number) FILTER (header = 'rating') AS rating,
       max(as_time) FILTER (header = 'timestamp') AS event_time
FROM accepted_cells
WHERE feed = 'train'
GROUP BY file_id, record_no
