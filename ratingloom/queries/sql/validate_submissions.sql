-- uses: submission_cells
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_ord) AS place FROM submission_cells
), due AS (
    SELECT *, unnest((SELECT list(DISTINCT file_name) FROM submissions)) AS file_name
    FROM (SELECT *, row_number() OVER (ORDER BY row_ord) AS place FROM test_pairs)
), rules AS (
    SELECT file_name, unnest([1, 2, 3, 4]) AS rule_no, unnest(['length', 'missing', 'order', 'range']) AS rule,
           unnest([abs(count(l.row_ord) - count(d.row_ord)),
                   count(*) FILTER (is_missing),
                   count(*) FILTER ((l.user_id = d.user_id AND l.book_id = d.book_id) IS NOT TRUE),
                   count(l.row_ord) FILTER ((prediction BETWEEN 0 AND 10) IS NOT TRUE)]) AS violations
    FROM lines l
    FULL JOIN due d USING (file_name, place)
    GROUP BY file_name
)
SELECT *, violations = 0 AS passed FROM rules
