-- uses: detailed_facts, book_genre_counts, longest_descriptions, description_terms, embedding_norms
WITH marked AS (
    SELECT *, coalesce(batch_day >= (SELECT date_trunc('month', max(batch_day)) FROM reading_log), false) AS is_new
    FROM detailed_facts
), earlier AS (
    FROM marked WHERE NOT is_new
), corpus AS (
    SELECT book_id, count(*) OVER () AS texts
    FROM longest_descriptions
    WHERE book_id IN (SELECT book_id FROM earlier WHERE source = 'train')
), vocabulary AS (
    SELECT term, ln((1 + texts) / (1 + count(*))) + 1 AS idf
    FROM description_terms JOIN corpus USING (book_id)
    GROUP BY term, texts
    HAVING count(*) BETWEEN 2 AND 0.95 * texts
    ORDER BY sum(term_count) DESC, term
    LIMIT 500
), sums AS (
    SELECT book_id, sum(term_count * idf) / sqrt(sum(pow(term_count * idf, 2))) AS total
    FROM description_terms JOIN vocabulary USING (term)
    GROUP BY book_id
)
SELECT batch_day, user_id, book_id, book_id_original, rating, event_time,
       coalesce(gender, '-1') AS gender,
       coalesce(age, (SELECT median(age) FROM earlier), -1) AS age,
       coalesce(author_id, -1) AS author_id,
       coalesce(publication_year, -1) AS publication_year,
       coalesce(language_code, '-1') AS language_code,
       coalesce(publisher, '-1') AS publisher,
       coalesce(avg_rating, (SELECT avg(rating) FROM earlier)) AS avg_rating,
       coalesce(book_genres_count, 0) AS book_genres_count,
       coalesce(total, 0) AS tfidf_sum,
       coalesce(embedding_norm, 0) AS embedding_norm
FROM marked
LEFT JOIN book_genre_counts USING (book_id)
LEFT JOIN sums USING (book_id)
LEFT JOIN embedding_norms USING (book_id)
WHERE is_new
