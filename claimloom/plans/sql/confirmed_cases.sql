-- Whose depression is confirmed by one inpatient or two outpatient diagnoses.
WITH judged AS (
    SELECT bene_id, dx_dt,
           CASE WHEN setting = 'inpatient' THEN 'inpatient'
                WHEN EXISTS (FROM depression_diagnoses e WHERE e.bene_id = d.bene_id
                             AND e.setting = 'outpatient' AND d.dx_dt - e.dx_dt BETWEEN 30 AND 365)
                THEN 'two_outpatient' END AS proof
    FROM depression_diagnoses d WHERE bene_id IS NOT NULL
)
SELECT bene_id, min(dx_dt) AS first_dx_dt, count(DISTINCT dx_dt) AS n_dx_days,
       min(dx_dt) FILTER (proof IS NOT NULL) AS confirmed_dt,
       coalesce(first(proof ORDER BY dx_dt, proof) FILTER (proof IS NOT NULL), 'unconfirmed') AS basis
FROM judged GROUP BY ALL
