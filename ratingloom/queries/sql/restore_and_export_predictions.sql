-- uses: submission_cells, stacked_facts
SELECT file_name, t.row_ord, user_id, book_id,
       if(prediction IS NULL, (SELECT avg(rating)
       FROM stacked_facts), least(10, greatest(0, prediction))) AS rating_predict,
       prediction IS NULL AS was_filled
FROM (SELECT *, unnest((SELECT list(DISTINCT file_name) FROM submissions)) AS file_name FROM test_pairs) t
LEFT JOIN (FROM submission_cells
           QUALIFY row_number() OVER (PARTITION BY file_name, user_id, book_id ORDER BY row_ord) = 1)
    USING (file_name, user_id, book_id)
