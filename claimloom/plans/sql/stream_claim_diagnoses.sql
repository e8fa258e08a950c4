-- Each diagnosis once.
SELECT DISTINCT * FROM claim_diagnoses
