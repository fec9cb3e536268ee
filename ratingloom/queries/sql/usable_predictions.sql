-- uses: submission_cells
SELECT file_name, user_id, book_id, prediction, least(10, greatest(0, prediction)) AS clipped
FROM submission_cells
WHERE prediction IS NOT NULL AND user_id IS NOT NULL AND book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, user_id, book_id ORDER BY row_ord) = 1
