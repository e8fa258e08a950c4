-- The overall summary as formatted lines.
WITH lines(line_no, characteristic, variable) AS (
    VALUES (1, 'Beneficiaries', 'female'), (2, 'Age at index, mean (SD)', 'age_at_index'),
           (3, 'Female', 'female'), (4, 'Race: White', 'race_white'),
           (5, 'Race: Black', 'race_black'), (6, 'Race: Other', 'race_other'),
           (7, 'Race: Hispanic', 'race_hispanic'), (8, 'Charlson index, mean (SD)', 'charlson_index'),
           (9, 'Charlson index 0', 'charlson_0'), (10, 'Charlson index 1-2', 'charlson_1_2'),
           (11, 'Charlson index 3+', 'charlson_3_plus'),
           (12, 'CMS chronic-condition depression flag (2009)', 'depression_flag'),
           (13, 'Hospitalized within 1 year', 'admitted'), (14, 'Died within 1 year', 'died_1y')
), numbers AS (
    SELECT variable, n_rows, mean, sd FROM cohort_summary_by_outcome WHERE stratum = 'all'
    UNION ALL SELECT 'admitted', count(*), count_if(hospitalized_1y) / count(*), NULL FROM study_cohort
)
SELECT line_no, characteristic,
       CASE line_no WHEN 1 THEN format('{:,}', n_rows)
            WHEN 2 THEN printf('%.1f (%.1f)', coalesce(mean, 'nan'), coalesce(sd, 'nan'))
            WHEN 8 THEN printf('%.2f (%.2f)', coalesce(mean, 'nan'), coalesce(sd, 'nan'))
            ELSE printf('%.1f%%', coalesce(100 * mean, 'nan')) END AS value
FROM lines JOIN numbers USING (variable)
