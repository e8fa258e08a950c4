-- The members of each study.
SELECT study_id, bene_id, index_dt,
       min(from_dt) FILTER (from_dt - index_dt BETWEEN 1 AND followup_days) AS first_admit_dt,
       min(j.death_dt) AS death_dt,
       least(first_admit_dt - index_dt, min(j.death_dt) - index_dt, followup_days)::INTEGER
           AS days_followed
FROM judged_study_rows j LEFT JOIN stage_inpatient USING (bene_id)
WHERE exit_step = 8
GROUP BY study_id, bene_id, index_dt, followup_days
