-- uses: filled_facts, tfidf_weights, embedding_norms
SELECT f.* EXCLUDE (row_ord), coalesce(total, 0) AS tfidf_sum, coalesce(embedding_norm, 0) AS embedding_norm
FROM filled_facts f
LEFT JOIN (SELECT book_id, sum(weight) AS total FROM tfidf_weights GROUP BY book_id) USING (book_id)
LEFT JOIN embedding_norms USING (book_id)
