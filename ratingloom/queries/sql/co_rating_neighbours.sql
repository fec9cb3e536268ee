-- uses: canonical_ratings
WITH raters AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS size FROM (SELECT DISTINCT user_id, book_id
    FROM canonical_ratings)
), candidates AS (
    SELECT a.book_id, b.book_id AS neighbour_id, count(*) AS common_users,
           count(*) / sqrt(a.size * b.size) AS similarity
    FROM raters a
    JOIN raters b ON a.user_id = b.user_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id, a.size, b.size
    HAVING common_users >= 3
)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INT AS place,
       neighbour_id, common_users, similarity
FROM candidates
QUALIFY place <= 10
