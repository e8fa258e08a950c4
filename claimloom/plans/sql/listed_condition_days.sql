-- The days on which a person had a diagnosis in a condition's ranges.
SELECT DISTINCT bene_id, condition_name, dx_dt, year
FROM dated_diagnoses JOIN expand_code_ranges ON icd9 ^@ prefix
