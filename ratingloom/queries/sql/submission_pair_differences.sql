WITH due AS (
    SELECT unnest((SELECT list(DISTINCT file_name) FROM submissions)) AS file_name, user_id, book_id
    FROM solutions
    WHERE solutions.file_name = 'solution.csv'
), found AS (
    SELECT file_name, user_id, book_id, count(*) AS file_rows, list(row_ord ORDER BY row_ord)[2] AS second_line
    FROM submissions
    GROUP BY file_name, user_id, book_id
), problems AS (
    SELECT 'missing' AS problem, *, 0::BIGINT AS file_rows, NULL AS second_line
    FROM (FROM due EXCEPT SELECT file_name, user_id, book_id FROM found)
    UNION ALL
    SELECT 'extra', f.* REPLACE (NULL AS second_line)
    FROM found f
    ANTI JOIN due d ON d.file_name = f.file_name
        AND d.user_id IS NOT DISTINCT FROM f.user_id AND d.book_id IS NOT DISTINCT FROM f.book_id
    UNION ALL
    SELECT 'repeated', * FROM found WHERE file_rows > 1
)
SELECT file_name, problem, user_id, book_id, file_rows,
       row_number() OVER (PARTITION BY file_name, problem
                          ORDER BY second_line, user_id NULLS FIRST, book_id NULLS FIRST) <= 5 AS is_example
FROM problems
