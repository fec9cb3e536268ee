-- uses: filled_facts
SELECT * EXCLUDE (row_ord) FROM filled_facts
