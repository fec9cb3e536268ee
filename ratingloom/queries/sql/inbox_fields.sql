-- Each file is read as a run of fields with their delimiters. Its quoting is sound if these cover all its text.
WITH texts AS (
    SELECT file_id, regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', '') || chr(13) || chr(10) AS text
    FROM inbox_files
), runs AS (
    SELECT file_id, text, regexp_extract_all(text, '("([^"]|"")*"|[^",\n]*?)(,|\r?\n)') AS pieces FROM texts
), pieces AS (
    SELECT file_id, is_sound, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, array_to_string(pieces, '') = text AS is_sound FROM runs)
), lines AS (
    SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (NOT ends_with(piece, ','))
               OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM pieces
), filled AS (
    FROM lines QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line_no) > 1 OR NOT is_sound
)
SELECT file_id, is_sound,
       dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_id, line_no ORDER BY place) AS column_no,
       count(*) OVER (PARTITION BY file_id, line_no) AS field_count,
       if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS cell
FROM filled
