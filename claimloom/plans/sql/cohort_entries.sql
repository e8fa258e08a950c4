-- The summary rows that meet all criteria.
SELECT bene_id, birth_dt, sex, race_cd, death_dt, index_dt
FROM judged_summary_rows WHERE first_failed_step IS NULL
