-- uses: longest_descriptions
SELECT book_id, regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}_]{2,}') AS tokens
FROM longest_descriptions
