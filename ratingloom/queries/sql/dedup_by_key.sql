-- uses: grouped_listings
SELECT book_id, title, author_id, author_name, publication_year, language_code, publisher, avg_rating
FROM grouped_listings
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_ord) = 1
