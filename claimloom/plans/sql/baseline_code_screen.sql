-- The bias that each baseline code could cause.
WITH codes AS (
    SELECT bene_id, setting AS source, left(icd9, 3) AS code FROM baseline_diagnoses
    UNION
    SELECT bene_id, 'drug', ingredient FROM usable_fills JOIN cohort_members USING (bene_id)
    WHERE index_dt - fill_dt BETWEEN 1 AND 365
), members AS (
    SELECT *, count(*) OVER () AS everybody, count(*) FILTER (treated) OVER () AS all_treated,
           count(*) FILTER (admitted) OVER () AS all_admitted
    FROM treatment_covariates
)
SELECT source, code, count(*) AS n_people, count(*) FILTER (treated) AS n_treated,
       count(*) FILTER (admitted) AS n_admitted,
       ((n_admitted + 0.5) / (n_people + 1))
           / ((all_admitted - n_admitted + 0.5) / (everybody - n_people + 1)) AS risk_ratio,
       ((n_treated + 0.5) / (all_treated + 1) * (risk_ratio - 1) + 1)
           / ((n_people - n_treated + 0.5) / (everybody - all_treated + 1) * (risk_ratio - 1) + 1) AS bias
FROM codes JOIN members USING (bene_id)
GROUP BY source, code, everybody, all_treated, all_admitted
