-- uses: clean_facts, upsert_users, upsert_catalog
WITH revised AS (
    SELECT * EXCLUDE (title_key, author_key, group_id) FROM grouped_listings
    WHERE book_id NOT IN (SELECT book_id FROM upsert_catalog WHERE outcome <> 'kept')
    UNION ALL BY NAME
    SELECT 0 AS row_ord, * EXCLUDE (outcome, file_id) FROM upsert_catalog WHERE outcome <> 'kept'
), regrouped AS (
    SELECT *, min(book_id) OVER (PARTITION BY [
        regexp_replace(lower(coalesce(cell, 'nan')), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
        FOR cell IN [title, author_name]]) AS group_id
    FROM revised
), moved AS (
    SELECT f.*, coalesce(m.canonical_id, book_id_original) AS new_id
    FROM clean_facts f
    LEFT JOIN (SELECT book_id, arg_max(group_id, row_ord) AS canonical_id FROM regrouped GROUP BY book_id) m
        ON m.book_id = book_id_original
)
SELECT source, user_id, new_id AS book_id, book_id_original, rating, event_time, u.gender, u.age, b.title, b.author_id,
       b.author_name, b.publication_year, b.language_code, b.publisher, b.avg_rating, f.book_id AS previous_book_id,
       (u.gender, u.age::FLOAT) IS DISTINCT FROM (f.gender, f.age::FLOAT) AS user_changed,
       (new_id, b.title, b.author_id, b.author_name, b.publication_year::FLOAT, b.language_code, b.publisher,
        b.avg_rating::FLOAT) IS DISTINCT FROM
       (f.book_id, f.title, f.author_id, f.author_name, f.publication_year::FLOAT, f.language_code, f.publisher,
        f.avg_rating::FLOAT) AS book_changed
FROM moved f
LEFT JOIN upsert_users u USING (user_id)
LEFT JOIN (FROM regrouped WHERE book_id = group_id
           QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_ord) = 1) b ON b.book_id = new_id
