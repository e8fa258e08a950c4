-- Every claim and fill.
SELECT 'inpatient' AS source, bene_id, from_dt AS day, payment AS amount FROM stage_inpatient
UNION ALL SELECT 'outpatient', bene_id, from_dt, payment FROM stage_outpatient
UNION ALL SELECT 'pde', bene_id, fill_dt, total_cost FROM stage_drug_events
