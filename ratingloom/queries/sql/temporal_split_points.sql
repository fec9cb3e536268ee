WITH reads AS (
    SELECT event_time, row_number() OVER (ORDER BY event_time NULLS LAST) - 1 AS place
    FROM reading_log WHERE has_read = 1
), wanted AS (
    SELECT train_percent, floor((SELECT count(*) FROM reads) * (train_percent::DOUBLE / 100))::BIGINT AS place
    FROM (SELECT unnest([50, 60, 70, 80, 90]) AS train_percent)
), sides AS (
    SELECT train_percent, cut.event_time AS cut_time,
           (SELECT count(*) FROM reads WHERE event_time <= cut.event_time) AS train_rows,
           (SELECT count(*) FROM reads WHERE event_time > cut.event_time) AS validation_rows,
           (SELECT min(event_time) FROM reads WHERE event_time > cut.event_time) AS first_validation_time
    FROM wanted
    LEFT JOIN reads cut USING (place)
)
SELECT *, train_rows > 0 AND validation_rows > 0 AS passed FROM sides
