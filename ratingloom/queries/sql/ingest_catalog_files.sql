-- uses: accepted_cells
SELECT file_id, record_no,
       max(as_integer) FILTER (header = 'book_id') AS book_id,
       max(as_text) FILTER (header = 'title') AS title,
       max(as_integer) FILTER (header = 'author_id') AS author_id,
       max(as_text) FILTER (header = 'author_name') AS author_name,
       max(as_number) FILTER (header = 'publication_year') AS publication_year,
       max(as_text) FILTER (header = 'language') AS language_code,
       max(as_text) FILTER (header = 'publisher') AS publisher,
       max(as_number) FILTER (header = 'avg_rating') AS avg_rating
FROM accepted_cells
WHERE feed = 'books'
GROUP BY file_id, record_no
