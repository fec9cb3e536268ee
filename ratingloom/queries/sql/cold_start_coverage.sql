-- uses: temporal_split, canonical_test_pairs, canonical_ratings
WITH judged AS (
    SELECT 'validation' AS target, user_id, book_id, author_id FROM temporal_split WHERE side = 'validation'
    UNION ALL SELECT 'test', user_id, book_id, author_id FROM canonical_test_pairs
), history AS (
    SELECT 'validation' AS target, user_id, book_id, author_id FROM temporal_split WHERE side = 'train'
    UNION ALL SELECT 'test', user_id, book_id, author_id FROM canonical_ratings
), flags AS (
    SELECT target,
           EXISTS (FROM history h WHERE h.target = j.target AND h.user_id = j.user_id) AS user_known,
           EXISTS (FROM history h WHERE h.target = j.target AND h.book_id = j.book_id) AS book_known,
           EXISTS (FROM history h WHERE h.target = j.target AND h.author_id = j.author_id) AS author_known
    FROM judged j
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY target) AS row_share
FROM (SELECT *, count(*) AS row_count FROM flags GROUP BY ALL)
