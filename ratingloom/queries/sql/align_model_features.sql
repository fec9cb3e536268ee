-- uses: filled_facts
SELECT row_ord, user_id::VARCHAR AS user_id, book_id::VARCHAR AS book_id, gender, age::VARCHAR AS age,
       author_id::VARCHAR AS author_id, publication_year::VARCHAR AS publication_year, language_code, publisher,
       avg_rating, book_genres_count::DOUBLE AS book_genres_count, 0::DOUBLE AS page_count
FROM filled_facts
WHERE source = 'test'
