-- Diagnoses per Charlson prefix.
SELECT condition, prefix, weight, count(icd9) AS n_diagnoses
FROM charlson_prefixes LEFT JOIN charlson_diagnoses USING (condition, prefix, weight)
GROUP BY ALL
