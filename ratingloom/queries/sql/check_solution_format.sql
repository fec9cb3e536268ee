-- uses: solution_cells
SELECT *, violations = 0 AS passed
FROM (
    SELECT file_name, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS rule_no,
           unnest(['duplicates', 'numeric', 'missing', 'range', 'stage_missing', 'stage_value', 'has_public',
                   'has_private']) AS rule,
           unnest([count(*) - count(DISTINCT (user_id, book_id)),
                   count(*) FILTER (number IS NULL AND NOT is_missing),
                   count(*) FILTER (is_missing),
                   count(*) FILTER (number < 0 OR number > 10),
                   count(*) FILTER (coalesce(stage, '') IN ('', 'NA', 'NaN')),
                   count(*) FILTER (stage NOT IN ('', 'NA', 'NaN', 'public', 'private')),
                   (count(*) FILTER (stage = 'public') = 0)::BIGINT,
                   (count(*) FILTER (stage = 'private') = 0)::BIGINT]) AS violations
    FROM solution_cells
    GROUP BY file_name
)
