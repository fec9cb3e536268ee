-- uses: grouped_listings, ingest_catalog_files
SELECT book_id, title, author_id, author_name, publication_year, language_code, publisher, avg_rating,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN book_id IN (SELECT book_id FROM books) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       file_id
FROM (FROM grouped_listings
      UNION ALL BY NAME
      SELECT r.*, received_at FROM ingest_catalog_files r JOIN inbox_files USING (file_id))
QUALIFY row_number() OVER (PARTITION BY book_id
                           ORDER BY received_at DESC NULLS LAST, file_id DESC, record_no DESC, row_ord DESC) = 1
