SELECT *, min(book_id) OVER (PARTITION BY title_key, author_key) AS group_id
FROM (
    SELECT * REPLACE (if(isnan(publication_year), NULL, publication_year::DOUBLE) AS publication_year,
                      if(isnan(avg_rating), NULL, avg_rating::DOUBLE) AS avg_rating),
           regexp_replace(lower(coalesce(title, 'nan')),
                          '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS title_key,
           regexp_replace(lower(coalesce(author_name, 'nan')),
                          '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS author_key
    FROM books
)
