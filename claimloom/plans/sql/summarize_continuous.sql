-- Mean and standard deviation of age and score.
SELECT variable, mean, sd FROM cohort_summary_by_outcome
WHERE stratum = 'all' AND variable IN ('age_at_index', 'charlson_index')
