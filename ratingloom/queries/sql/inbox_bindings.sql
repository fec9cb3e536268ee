-- uses: inbox_fields
WITH needed(feed, header, kind) AS (
    VALUES ('train', 'user_id', 'id'), ('train', 'book_id', 'id'), ('train', 'has_read', 'integer'),
           ('train', 'rating', 'number'), ('train', 'timestamp', 'time'),
           ('books', 'book_id', 'id'), ('books', 'author_id', 'id'), ('books', 'title', 'text'),
           ('books', 'author_name', 'text'), ('books', 'language', 'text'), ('books', 'publisher', 'text'),
           ('books', 'publication_year', 'number'), ('books', 'avg_rating', 'number'),
           ('users', 'user_id', 'id'), ('users', 'gender', 'text'), ('users', 'age', 'number')
)
SELECT i.file_id, header, kind, min(column_no) AS column_no, min(field_count) AS field_count
FROM inbox_files i
JOIN needed USING (feed)
LEFT JOIN inbox_fields f ON f.file_id = i.file_id AND record_no = 0 AND cell = header
GROUP BY ALL
