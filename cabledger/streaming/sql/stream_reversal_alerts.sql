SELECT * EXCLUDE (charges, reversals, canceled, unmatched)
FROM (${reversal_matching})
WHERE charges > 0
