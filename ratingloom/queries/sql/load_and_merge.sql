-- uses: stacked_facts, grouped_listings
SELECT source, user_id, book_id, rating, event_time, gender, if(isnan(age), NULL, age::DOUBLE) AS age,
       title, author_id, author_name, publication_year, language_code, publisher, avg_rating
FROM stacked_facts
LEFT JOIN users USING (user_id)
LEFT JOIN (FROM grouped_listings QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_ord) = 1) USING (book_id)
