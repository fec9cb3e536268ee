-- uses: description_tokens
WITH dimensions AS (
    SELECT range(max(len(embedding))) FROM token_vectors
), entries AS (
    SELECT token, dim_index,
           coalesce(if(isnan(embedding[dim_index + 1]), NULL, embedding[dim_index + 1]::DOUBLE), 0) AS value
    FROM (SELECT *, unnest((FROM dimensions)) AS dim_index FROM token_vectors)
), means AS (
    SELECT book_id, dim_index, avg(value) AS mean
    FROM (SELECT book_id, unnest(['[CLS]'] || tokens[1:510] || ['[SEP]']) AS token FROM description_tokens)
    JOIN entries USING (token)
    GROUP BY ALL
)
SELECT book_id, dim_index::INT AS dim_index, coalesce(mean, 0) AS component
FROM (SELECT book_id, unnest((FROM dimensions)) AS dim_index FROM description_tokens)
LEFT JOIN means USING (book_id, dim_index)
