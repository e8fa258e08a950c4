-- Raw inpatient and outpatient claims together.
SELECT 'inpatient' AS setting, * FROM inpatient_claims
UNION ALL BY NAME SELECT 'outpatient' AS setting, * FROM outpatient_claims
