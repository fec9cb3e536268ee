-- uses: solution_cells
SELECT user_id, book_id, stage, number AS rating
FROM solution_cells
WHERE file_name = 'solution.csv' AND number IS NOT NULL AND stage IN ('public', 'private')
  AND user_id IS NOT NULL AND book_id IS NOT NULL
