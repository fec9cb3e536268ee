-- uses: inbox_fields
SELECT *, trim(cell, ' ') IN ('', 'NA', 'NaN') AS is_missing,
       CASE WHEN cell NOT IN ('', 'NA', 'NaN') THEN cell END AS as_text,
       CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN try_cast(cell AS BIGINT) END AS as_integer,
       CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(cell, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND NOT starts_with(trim(cell, ' '), '0000')
            THEN try_cast(trim(cell, ' ') AS TIMESTAMP) END AS as_time
FROM inbox_fields
WHERE record_no > 0
