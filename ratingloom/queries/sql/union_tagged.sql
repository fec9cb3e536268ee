-- uses: stacked_facts
SELECT source, user_id, book_id, rating, event_time, row_ord FROM stacked_facts
