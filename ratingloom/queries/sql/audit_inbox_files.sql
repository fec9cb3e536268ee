-- uses: inbox_statuses, accepted_cells
SELECT file_id, feed, status, coalesce(accepted, 0) AS accepted_records,
       if(status = 'ok', records - coalesce(accepted, 0), 0) AS rejected_records
FROM inbox_statuses
LEFT JOIN (SELECT file_id, count(DISTINCT record_no) AS accepted FROM accepted_cells GROUP BY file_id) USING (file_id)
