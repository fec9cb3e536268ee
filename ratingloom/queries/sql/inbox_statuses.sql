-- uses: inbox_fields, inbox_bindings
SELECT file_id, feed, received_at, records,
       CASE WHEN feed NOT IN ('train', 'books', 'users') THEN 'unknown_feed'
            WHEN is_sound IS NULL THEN 'empty'
            WHEN NOT is_sound THEN 'bad_quoting'
            WHEN file_id IN (SELECT file_id FROM inbox_bindings WHERE column_no IS NULL) THEN 'missing_column'
            ELSE 'ok' END AS status
FROM inbox_files
LEFT JOIN (SELECT file_id, is_sound, max(record_no) AS records FROM inbox_fields GROUP BY ALL) USING (file_id)
