-- Each diagnosis with every Charlson condition that it matches.
SELECT bene_id, clm_id, setting, dx_dt, dx_position, icd9, condition, weight, prefix
FROM charlson_diagnoses
