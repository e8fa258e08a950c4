-- Treatment, baseline covariates and outcome of the members followed beyond day 30.
SELECT bene_id,
       EXISTS (FROM antidepressant_fills f
               WHERE f.bene_id = m.bene_id AND fill_dt - index_dt BETWEEN 0 AND 30) AS treated,
       age_at_index, female, charlson_index,
       EXISTS (FROM stage_inpatient c
               WHERE c.bene_id = m.bene_id AND index_dt - from_dt BETWEEN 1 AND 365) AS prior_admission,
       (SELECT count(DISTINCT from_dt) FROM stage_outpatient c
        WHERE c.bene_id = m.bene_id AND index_dt - from_dt BETWEEN 1 AND 365) AS visit_days,
       (SELECT count(DISTINCT ingredient) FROM usable_fills f
        WHERE f.bene_id = m.bene_id AND index_dt - fill_dt BETWEEN 1 AND 365) AS n_drugs,
       days_followed, outcome = 'admitted' AS admitted
FROM person_level_cohort m
WHERE days_followed > 30
  AND NOT EXISTS (FROM antidepressant_fills f
                  WHERE f.bene_id = m.bene_id AND index_dt - fill_dt BETWEEN 1 AND 365)
