-- uses: longest_descriptions, description_terms, canonical_log
WITH corpus AS (
    SELECT book_id, count(*) OVER () AS texts
    FROM longest_descriptions
    WHERE book_id IN (SELECT book_id FROM canonical_log WHERE has_read = 1)
), kept AS (
    SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count,
           ln((1 + texts) / (1 + count(*))) + 1 AS idf
    FROM description_terms JOIN corpus USING (book_id)
    GROUP BY term, texts
    HAVING doc_count BETWEEN 2 AND 0.95 * texts
    ORDER BY total_count DESC, term
    LIMIT 500
)
SELECT (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, * FROM kept
