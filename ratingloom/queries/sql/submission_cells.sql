SELECT *, coalesce(trim(rating_predict, ' '), '') IN ('', 'NA', 'NaN') AS is_missing,
       CASE WHEN regexp_full_match(rating_predict, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(rating_predict AS DOUBLE))
            THEN try_cast(rating_predict AS DOUBLE) END AS prediction
FROM submissions
