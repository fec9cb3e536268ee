-- uses: submission_cells, submission_pair_differences
WITH differences AS (
    SELECT file_name, count(*) FILTER (problem = 'missing') AS lacking, count(*) FILTER (problem = 'extra') AS extra
    FROM submission_pair_differences
    GROUP BY file_name
), rules AS (
    SELECT file_name, unnest([1, 2, 3, 4, 5, 6]) AS rule_no,
           unnest(['numeric', 'missing', 'duplicates', 'row_count', 'missing_pairs', 'extra_pairs']) AS rule,
           unnest([count(*) FILTER (prediction IS NULL AND NOT is_missing),
                   count(*) FILTER (is_missing),
                   count(*) - count(DISTINCT (user_id, book_id)),
                   abs(count(*) - (SELECT count(*) FROM solutions WHERE solutions.file_name = 'solution.csv')),
                   coalesce(max(lacking), 0),
                   coalesce(max(extra), 0)]) AS violations
    FROM submission_cells
    LEFT JOIN differences USING (file_name)
    GROUP BY file_name
)
SELECT *, violations = 0 AS passed FROM rules
