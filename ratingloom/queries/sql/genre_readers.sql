-- uses: canonical_ratings, distinct_bridge
SELECT genre_id, period_label, count(*) AS ratings_count, count(DISTINCT user_id) AS readers
FROM (SELECT *, unnest([strftime(event_time, '%Y-%m'), strftime(event_time, '%Y'), 'all']) AS period_label
      FROM canonical_ratings WHERE event_time IS NOT NULL)
JOIN distinct_bridge USING (book_id)
GROUP BY genre_id, period_label
