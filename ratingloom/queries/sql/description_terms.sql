-- uses: description_tokens
WITH words AS (
    SELECT book_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM description_tokens
), terms AS (
    SELECT book_id, word AS term FROM words
    UNION ALL
    SELECT book_id, word || ' ' || lead(word) OVER (PARTITION BY book_id ORDER BY place) FROM words
)
SELECT book_id, term, count(*) AS term_count FROM terms WHERE term IS NOT NULL GROUP BY ALL
