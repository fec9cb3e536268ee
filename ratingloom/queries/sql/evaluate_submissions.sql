-- uses: check_solution_format, check_submission_format, submission_cells, solution_cells
WITH statuses AS (
    SELECT file_name,
           if((SELECT bool_and(passed) FROM check_solution_format s WHERE s.file_name = 'solution.csv'),
              coalesce(arg_min(rule, rule_no) FILTER (NOT passed), 'ok'), 'bad_solution') AS status
    FROM check_submission_format
    GROUP BY file_name
), errors AS (
    SELECT p.file_name, 'ok' AS status, stage, least(10, greatest(0, prediction)) - number AS miss
    FROM submission_cells p
    JOIN solution_cells t ON t.file_name = 'solution.csv'
        AND t.user_id IS NOT DISTINCT FROM p.user_id AND t.book_id IS NOT DISTINCT FROM p.book_id
)
SELECT file_name, status,
       sqrt(avg(miss * miss) FILTER (stage = 'public')) AS public_rmse,
       avg(abs(miss)) FILTER (stage = 'public') AS public_mae,
       1 - (public_rmse + public_mae) / 20 AS public_score,
       sqrt(avg(miss * miss) FILTER (stage = 'private')) AS private_rmse,
       avg(abs(miss)) FILTER (stage = 'private') AS private_mae,
       1 - (private_rmse + private_mae) / 20 AS private_score
FROM statuses
LEFT JOIN errors USING (file_name, status)
GROUP BY file_name, status
