-- The members' diagnoses in the year before the index date.
SELECT bene_id, index_dt, clm_id, setting, dx_dt, dx_position, icd9,
       (index_dt - dx_dt)::INTEGER AS days_before
FROM cohort_members JOIN claim_diagnoses USING (bene_id)
WHERE days_before BETWEEN 1 AND 365
