-- The members' Charlson conditions in the year before the index date.
SELECT bene_id, condition, weight
FROM baseline_diagnoses JOIN charlson_prefixes ON icd9 ^@ prefix
GROUP BY ALL
