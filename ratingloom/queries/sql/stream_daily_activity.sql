SELECT event_time::DATE AS event_day, count(*) FILTER (on_time) AS row_count,
       count(DISTINCT user_id) FILTER (on_time) AS user_count,
       count(*) FILTER (on_time AND has_read = 1) AS read_rows,
       avg(rating) FILTER (on_time AND has_read = 1 AND NOT isnan(rating)) AS mean_rating,
       count(*) FILTER (NOT on_time) AS late_rows
FROM (SELECT *, batch_day - event_time::DATE <= 7 AS on_time FROM reading_log WHERE event_time IS NOT NULL)
GROUP BY event_day
