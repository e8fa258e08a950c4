-- The rows left after step 2.
SELECT bene_id, birth_dt, sex, race_cd, death_dt
FROM judged_summary_rows WHERE coalesce(first_failed_step, 8) > 2
