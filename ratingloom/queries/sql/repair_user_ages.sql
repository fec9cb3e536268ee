WITH typed AS (SELECT user_id, gender, if(isnan(age), NULL, age::DOUBLE) AS raw FROM users)
SELECT user_id, gender, if(raw < 5 OR raw > 100, median(raw) OVER (), raw) AS age,
       coalesce(raw < 5 OR raw > 100, false) AS was_repaired
FROM typed
