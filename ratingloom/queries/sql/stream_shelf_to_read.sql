-- uses: canonical_log
SELECT DISTINCT user_id, book_id, s.event_time AS shelved_at, r.event_time AS read_at,
       (epoch_us(r.event_time) - epoch_us(s.event_time)) / 1e6 / 86400 AS wait_days
FROM canonical_log s
JOIN canonical_log r USING (user_id, book_id)
WHERE s.has_read = 0 AND r.has_read = 1 AND r.event_time > s.event_time
  AND r.event_time <= s.event_time + INTERVAL 90 DAY
