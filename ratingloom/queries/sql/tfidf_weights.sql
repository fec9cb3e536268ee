-- uses: description_terms, tfidf_vocabulary
SELECT book_id, term_index, term_count,
       term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY book_id)) AS weight
FROM description_terms
JOIN tfidf_vocabulary USING (term)
