-- uses: clean_facts
SELECT DISTINCT user_id, book_id, book_id_original, rating, event_time, gender, age, author_id, publication_year,
       avg_rating
FROM clean_facts
WHERE source = 'train'
