-- uses: submission_cells
SELECT file_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
       count(*) FILTER (prediction IS NULL AND NOT is_missing) AS non_numeric_count,
       count(*) FILTER (prediction < 0 OR prediction > 10) AS out_of_range_count,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction, avg(prediction) AS mean_prediction
FROM submission_cells
GROUP BY file_name
