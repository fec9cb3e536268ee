-- uses: canonical_descriptions
SELECT book_id, first(description ORDER BY length(description) DESC NULLS LAST, description) AS description,
       count(*) AS candidate_rows
FROM canonical_descriptions
GROUP BY book_id
