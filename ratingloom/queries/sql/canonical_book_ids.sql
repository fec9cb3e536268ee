-- uses: grouped_listings
SELECT book_id, arg_max(group_id, row_ord) AS canonical_id
FROM grouped_listings
GROUP BY book_id
