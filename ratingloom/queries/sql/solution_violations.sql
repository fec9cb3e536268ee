-- uses: solution_cells
WITH flagged AS (
    SELECT file_name, user_id, book_id, rating, stage,
           unnest([if(count(*) OVER (PARTITION BY file_name, user_id, book_id) > 1, 'duplicates', NULL),
                   if(number IS NULL AND NOT is_missing, 'numeric', NULL),
                   if(is_missing, 'missing', NULL),
                   if(number < 0 OR number > 10, 'range', NULL),
                   if(coalesce(stage, '') IN ('', 'NA', 'NaN'), 'stage_missing', NULL),
                   if(stage NOT IN ('', 'NA', 'NaN', 'public', 'private'), 'stage_value', NULL)]) AS rule
    FROM solution_cells
)
SELECT file_name, rule, user_id, book_id, rating, stage, count(*) AS row_count,
       row_number() OVER (PARTITION BY file_name, rule, if(rule = 'stage_value', stage, NULL)
                          ORDER BY user_id NULLS FIRST, book_id NULLS FIRST, rating NULLS FIRST, stage NULLS FIRST)
           <= if(rule = 'stage_value', 1, 5) AS is_example
FROM flagged
WHERE rule IS NOT NULL
GROUP BY file_name, rule, user_id, book_id, rating, stage
