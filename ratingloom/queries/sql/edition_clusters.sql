-- uses: grouped_listings, canonical_book_ids
WITH RECURSIVE links AS (
    SELECT book_id AS a, group_id AS b FROM grouped_listings UNION SELECT group_id, book_id FROM grouped_listings
), reachable AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b
)
SELECT book_id, min(b) AS cluster_id, count(*) AS cluster_size, min(b) <> canonical_id AS differs_from_canonical
FROM canonical_book_ids
JOIN reachable ON a = book_id
GROUP BY book_id, canonical_id
