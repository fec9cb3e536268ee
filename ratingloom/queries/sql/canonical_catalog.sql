-- uses: grouped_listings
SELECT book_id, title, author_id, author_name, publication_year, language_code, publisher, avg_rating, edition_count
FROM grouped_listings
JOIN (SELECT group_id, count(DISTINCT book_id) AS edition_count
FROM grouped_listings GROUP BY group_id) USING (group_id)
WHERE book_id = group_id
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_ord) = 1
