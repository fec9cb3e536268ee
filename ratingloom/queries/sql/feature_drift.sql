-- uses: clean_facts
WITH categories AS (
    SELECT source,
           unnest(['user_id', 'book_id', 'gender', 'age', 'author_id', 'publication_year', 'language_code',
                   'publisher']) AS feature,
           unnest([user_id::VARCHAR, book_id::VARCHAR, gender, age::VARCHAR, author_id::VARCHAR,
                   publication_year::VARCHAR, language_code, publisher]) AS category
    FROM clean_facts
), counts AS (
    SELECT feature, category, count(*) FILTER (source = 'train') AS train, count(*) FILTER (source = 'test') AS test
    FROM categories
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(train / nullif(sum(train) OVER same, 0) - test / nullif(sum(test) OVER same, 0)) AS gap
    FROM counts
    WINDOW same AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (train > 0) AS train_categories, count(*) FILTER (test > 0) AS test_categories,
       sum(if(train = 0, test, 0))::BIGINT AS unseen_test_rows,
       sum(if(category IS NULL, train, 0))::BIGINT AS train_null_rows,
       sum(if(category IS NULL, test, 0))::BIGINT AS test_null_rows,
       sum(gap) / 2 AS distance
FROM gaps
GROUP BY feature
