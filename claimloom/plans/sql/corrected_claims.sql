-- The raw outpatient claims after all corrections.
SELECT * FROM outpatient_claims ANTI JOIN valid_corrections USING (clm_id, segment)
UNION ALL BY NAME
SELECT * EXCLUDE (received_ts, adj_action, version, valid_to)
FROM valid_corrections WHERE valid_to IS NULL AND adj_action != 'void'
