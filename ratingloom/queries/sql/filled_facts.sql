-- uses: detailed_facts, book_genre_counts
SELECT row_ord, source, user_id, book_id, book_id_original, rating, event_time,
       coalesce(gender, '-1') AS gender,
       coalesce(age, (SELECT median(age) FROM detailed_facts), -1) AS age,
       coalesce(author_id, -1) AS author_id,
       coalesce(publication_year, -1) AS publication_year,
       coalesce(language_code, '-1') AS language_code,
       coalesce(publisher, '-1') AS publisher,
       coalesce(avg_rating, (SELECT avg(rating) FROM detailed_facts)) AS avg_rating,
       coalesce(book_genres_count, 0) AS book_genres_count
FROM detailed_facts
LEFT JOIN book_genre_counts USING (book_id)
