-- Dated diagnoses of depression.
SELECT * FROM claim_diagnoses
WHERE (left(icd9, 4) IN ('2962', '2963', '3004') OR left(icd9, 3) = '311') AND dx_dt IS NOT NULL
