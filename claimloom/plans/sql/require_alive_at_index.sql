-- The rows left after step 7.
SELECT * FROM cohort_entries
