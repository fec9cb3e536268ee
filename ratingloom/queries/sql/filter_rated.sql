-- uses: stacked_facts
SELECT user_id, book_id, rating, event_time FROM stacked_facts WHERE source = 'train'
