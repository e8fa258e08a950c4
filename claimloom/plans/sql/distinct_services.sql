-- Every claim and fill, copies counting once.
SELECT 'inpatient' AS source, bene_id, from_dt AS day, payment AS amount
FROM (SELECT DISTINCT * FROM stage_inpatient)
UNION ALL SELECT 'outpatient', bene_id, from_dt, payment FROM (SELECT DISTINCT * FROM stage_outpatient)
UNION ALL SELECT 'pde', bene_id, fill_dt, total_cost FROM (SELECT DISTINCT * FROM stage_drug_events)
