-- uses: detailed_facts
SELECT * EXCLUDE (batch_day, row_ord) FROM detailed_facts
