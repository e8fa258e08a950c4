-- Each diagnosis with every Charlson prefix that it starts with.
SELECT *, year(dx_dt)::INTEGER AS year FROM claim_diagnoses JOIN charlson_prefixes ON icd9 ^@ prefix
