-- uses: temporal_split
SELECT side, count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM temporal_split
GROUP BY side
