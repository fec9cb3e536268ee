-- uses: canonical_ratings
SELECT DISTINCT book_id, event_day, count(*) OVER (PARTITION BY book_id, event_day) AS day_count,
       count(*) OVER past_30 AS count_30, avg(rating) OVER past_30 AS mean_30,
       count(*) OVER past_365 AS count_365, avg(rating) OVER past_365 AS mean_365
FROM (SELECT *, event_time::DATE AS event_day, event_day - DATE '1970-01-01' AS day_no
      FROM canonical_ratings WHERE event_time IS NOT NULL)
WINDOW past_30 AS (PARTITION BY book_id ORDER BY day_no RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING),
       past_365 AS (PARTITION BY book_id ORDER BY day_no RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
