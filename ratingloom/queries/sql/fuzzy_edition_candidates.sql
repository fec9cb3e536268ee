-- uses: canonical_catalog
WITH reduced AS (
    SELECT book_id, regexp_replace(lower(title), '[^\p{L}\p{N}]', '', 'g') AS letters,
           regexp_replace(lower(author_name), '[^\p{L}\p{N}]', '', 'g') AS author
    FROM canonical_catalog
    WHERE letters <> '' AND author <> ''
)
SELECT DISTINCT least(a.book_id, b.book_id) AS book_id_a, greatest(a.book_id, b.book_id) AS book_id_b,
       (a.letters <> b.letters)::INT AS edits
FROM reduced a
JOIN reduced b ON a.author = b.author AND a.book_id <> b.book_id AND length(a.letters) - length(b.letters) IN (0, 1),
     unnest(range(length(a.letters))) AS place(i)
WHERE left(a.letters, i) = left(b.letters, i)
  AND substr(a.letters, i + 2) IN (substr(b.letters, i + 1), substr(b.letters, i + 2))
