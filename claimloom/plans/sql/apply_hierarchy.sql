-- The baseline conditions that no severe form replaces.
WITH found AS (
    SELECT DISTINCT bene_id, condition, weight, severe_form
    FROM baseline_diagnoses JOIN charlson_prefixes ON icd9 ^@ prefix
)
SELECT bene_id, condition, weight
FROM found f ANTI JOIN found worse ON (worse.bene_id, worse.condition) = (f.bene_id, f.severe_form)
