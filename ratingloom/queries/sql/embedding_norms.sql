-- uses: description_embeddings
SELECT book_id, sqrt(sum(component * component)) AS embedding_norm, arg_min(component, dim_index) AS first_component
FROM description_embeddings
GROUP BY book_id
