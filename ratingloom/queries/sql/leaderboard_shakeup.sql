-- uses: evaluate_submissions
SELECT file_name, public_score, private_score,
       (rank() OVER (ORDER BY round(public_score, 6) DESC))::INT AS public_rank,
       (rank() OVER (ORDER BY round(private_score, 6) DESC))::INT AS private_rank,
       public_rank - private_rank AS places_gained
FROM evaluate_submissions
WHERE status = 'ok'
