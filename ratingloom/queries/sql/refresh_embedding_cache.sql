-- uses: canonical_descriptions, longest_descriptions, embedding_norms
WITH earlier AS (
    SELECT book_id, coalesce(first(description ORDER BY length(description) DESC NULLS LAST, description), '') AS text
    FROM canonical_descriptions
    WHERE batch_day < (SELECT date_trunc('month', max(batch_day)) FROM book_descriptions)
    GROUP BY book_id
)
SELECT book_id,
       CASE WHEN text IS NULL THEN 'new' WHEN text = coalesce(description, '') THEN 'reused'
            ELSE 'changed' END AS outcome,
       embedding_norm, first_component
FROM longest_descriptions
LEFT JOIN earlier USING (book_id)
JOIN embedding_norms USING (book_id)
