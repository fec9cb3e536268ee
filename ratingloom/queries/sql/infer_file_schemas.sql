-- uses: inbox_statuses, inbox_fields, inbox_cells
SELECT file_id, column_no::INT AS column_no, h.cell AS column_name,
       CASE WHEN count(c.cell) = 0 THEN 'string'
            WHEN bool_and(as_integer IS NOT NULL) THEN 'bigint'
            WHEN bool_and(as_number IS NOT NULL OR is_missing) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(c.cell) AS cell_count, count(*) FILTER (is_missing) AS missing_count
FROM inbox_statuses
JOIN inbox_fields h USING (file_id)
LEFT JOIN inbox_cells c USING (file_id, column_no, field_count)
WHERE status IN ('ok', 'missing_column') AND h.record_no = 0
GROUP BY ALL
