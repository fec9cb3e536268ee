-- uses: submission_cells, true_ratings
SELECT file_name, stage, count(*) AS matched_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - (rmse + mae) / 20 AS score
FROM (SELECT *, least(10, greatest(0, prediction)) - rating AS miss
      FROM submission_cells JOIN true_ratings USING (user_id, book_id)
      WHERE prediction IS NOT NULL)
GROUP BY file_name, stage
