SELECT *, coalesce(trim(rating, ' '), '') IN ('', 'NA', 'NaN') AS is_missing,
       CASE WHEN regexp_full_match(rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(rating AS DOUBLE))
            THEN try_cast(rating AS DOUBLE) END AS number
FROM solutions
