-- uses: clean_facts, repair_user_ages, grouped_listings, temporal_split_points
WITH cut AS (SELECT cut_time FROM temporal_split_points WHERE train_percent = 80)
SELECT (SELECT count(*) FROM reading_log) AS log_rows,
       count(*) FILTER (source = 'train') AS train_rows,
       count(*) FILTER (source = 'test') AS test_rows,
       (SELECT count(*) FROM repair_user_ages WHERE was_repaired) AS repaired_ages,
       (SELECT count(*) - count(DISTINCT group_id) FROM grouped_listings) AS duplicate_editions,
       count(*) FILTER (book_id <> book_id_original) AS remapped_rows,
       count(*) FILTER (source = 'train' AND rating IS NULL) AS unrated_rows,
       count(*) FILTER (event_time <= (FROM cut)) AS early_rows,
       count(*) FILTER (event_time > (FROM cut)) AS late_rows,
       count(*) FILTER (source = 'train' AND event_time IS NULL) AS untimed_rows
FROM clean_facts
