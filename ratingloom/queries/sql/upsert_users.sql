-- uses: accepted_cells
WITH versions AS (
    SELECT user_id, gender, if(isnan(age), NULL, age::DOUBLE) AS age_raw FROM users
    UNION ALL BY NAME
    SELECT received_at, file_id, record_no,
           max(as_integer) FILTER (header = 'user_id') AS user_id,
           max(as_text) FILTER (header = 'gender') AS gender,
           max(as_number) FILTER (header = 'age') AS age_raw
    FROM accepted_cells
    WHERE feed = 'users'
    GROUP BY ALL
), latest AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC NULLS LAST, file_id DESC, record_no DESC) = 1
)
SELECT user_id, gender, age_raw, if(age_raw < 5 OR age_raw > 100, median(age_raw) OVER (), age_raw) AS age,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN user_id IN (SELECT user_id FROM users) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM latest
