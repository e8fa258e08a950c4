-- The rows left after step 1.
SELECT bene_id, birth_dt, sex, race_cd, death_dt FROM judged_summary_rows
