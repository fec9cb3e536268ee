-- uses: ingest_log_files
SELECT user_id, book_id, has_read, if(isnan(rating), NULL, rating::FLOAT::DOUBLE) AS rating, event_time,
       min(coalesce(batch_day, received_at::DATE)) AS first_day, count(batch_day) = 0 AS is_new
FROM (FROM reading_log
      UNION ALL BY NAME
      SELECT r.*, received_at FROM ingest_log_files r JOIN inbox_files USING (file_id))
GROUP BY ALL
