-- uses: usable_predictions, stacked_facts
WITH overall AS (SELECT avg(rating) FROM stacked_facts)
SELECT row_ord, user_id, book_id, count(clipped) AS file_count,
       coalesce(avg(clipped), (FROM overall)) AS rating_predict,
       coalesce(median(clipped), (FROM overall)) AS median_predict
FROM test_pairs
LEFT JOIN usable_predictions USING (user_id, book_id)
GROUP BY row_ord, user_id, book_id
