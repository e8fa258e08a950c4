-- Each entry with its age and outcomes.
SELECT e.*, first_admit_dt, (4 * (index_dt - birth_dt) // 1461)::INTEGER AS age_at_index,
       (first_admit_dt > index_dt) IS TRUE AS hospitalized_1y,
       (death_dt - index_dt <= 365) IS TRUE AS died_1y,
       least(first_admit_dt - index_dt, death_dt - index_dt, 365)::INTEGER AS days_followed
FROM cohort_entries e JOIN member_facts USING (bene_id)
