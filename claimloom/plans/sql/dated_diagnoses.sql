-- The diagnoses that have a person and a date.
SELECT *, year(dx_dt)::INTEGER AS year
FROM claim_diagnoses
WHERE bene_id IS NOT NULL AND dx_dt IS NOT NULL
