-- uses: usable_predictions
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS common_pairs,
       count(*) FILTER (a.clipped = b.clipped) AS equal_pairs,
       sqrt(avg(pow(a.clipped - b.clipped, 2))) AS rms_difference,
       CASE WHEN min(a.clipped) < max(a.clipped) AND min(b.clipped) < max(b.clipped)
            THEN corr(a.clipped, b.clipped) END AS correlation
FROM usable_predictions a
JOIN usable_predictions b USING (user_id, book_id)
WHERE a.file_name < b.file_name
GROUP BY ALL
