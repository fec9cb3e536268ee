-- uses: grouped_listings
SELECT book_id, group_id AS canonical_id, title_key, author_key, count(*) OVER (PARTITION BY book_id) AS listing_count
FROM grouped_listings
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_ord DESC) = 1
