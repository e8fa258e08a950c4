-- Every person and year in a summary.
SELECT DISTINCT bene_id, year FROM stage_beneficiaries WHERE bene_id IS NOT NULL
