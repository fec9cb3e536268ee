-- uses: longest_descriptions, canonical_log
SELECT book_id, description
FROM longest_descriptions
WHERE book_id IN (SELECT book_id FROM canonical_log WHERE has_read = 1)
