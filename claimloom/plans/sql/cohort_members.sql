-- Each member once.
SELECT DISTINCT bene_id, index_dt FROM cohort_entries
