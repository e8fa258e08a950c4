-- The first recorded death under each id.
SELECT DISTINCT ON (bene_id) bene_id, death_dt
FROM stage_beneficiaries WHERE death_dt IS NOT NULL ORDER BY ALL
