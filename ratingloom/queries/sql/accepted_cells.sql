-- uses: inbox_statuses, inbox_bindings, inbox_cells
SELECT *
FROM inbox_statuses
JOIN inbox_bindings USING (file_id)
JOIN inbox_cells USING (file_id, column_no, field_count)
WHERE status = 'ok'
QUALIFY bool_and(CASE kind WHEN 'id' THEN as_integer IS NOT NULL
                           WHEN 'integer' THEN is_missing OR try_cast(as_integer AS INT) IS NOT NULL
                           WHEN 'number' THEN is_missing OR as_number IS NOT NULL
                           WHEN 'time' THEN is_missing OR as_time IS NOT NULL
                           ELSE true END) OVER (PARTITION BY file_id, record_no)
